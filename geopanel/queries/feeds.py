"""Extraction, ingestion and data quality checks for the complaint and permit feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.functions.clock import whole_seconds_between
from geopanel.functions.columns import evaluate_once
from geopanel.functions.parsing import ascii_label, wall_clock
from geopanel.jobs import extract
from geopanel.jobs.case_store import CaseStore
from geopanel.jobs.permit_history import merge_permit_batch
from geopanel.plans import cases, faults, feed_audit, permits, pulls
from geopanel.plans.city import City
from geopanel.session import new_workspace_path, run_concurrently
from geopanel.sources.paged_feed import PaginationConfig, paginate_table
from geopanel.sources.store import create_store
from geopanel.sources.tables import CASE_FIELDS, RawTables
from geopanel.study import Study


def extract_cases(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the raw complaints that match the study's dates, agencies and complaint types."""
    feed = extract.table_feed(RawTables(spark, data_dir), "service_requests")
    staged = extract.stage_cases(
        spark, feed, workspace or new_workspace_path(spark), Study()
    )
    return staged.read("rows")


def extract_permits(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the raw permits that fall entirely within the study window."""
    feed = extract.table_feed(RawTables(spark, data_dir), "film_permits")
    staged = extract.stage_permits(
        spark, feed, workspace or new_workspace_path(spark), Study()
    )
    return staged.read("rows")


def case_points(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse each study complaint's date and coordinates, and quarantine invalid locations."""
    city = City(spark, data_dir, workspace=workspace)
    feed = city.tables.read("service_requests")
    typed_cases = cases.add_typed_columns(cases.filter_to_study(feed, Study()))
    city.store("case_points").commit(
        replace={"quarantine": faults.find_invalid_locations(typed_cases)}
    )
    return typed_cases.filter(cases.HAS_LOCATION).select(
        "row_id",
        "unique_key",
        "agency",
        "complaint_type",
        "created_time",
        "date",
        "x",
        "y",
    )


def permit_intervals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse permit timestamps and segment lists, and quarantine permits with no street text."""
    city = City(spark, data_dir, workspace=workspace)
    study_permits = permits.in_study(city.tables.read("film_permits"), Study())
    city.store("permit_intervals").commit(
        replace={"quarantine": faults.find_missing_street_texts(study_permits)}
    )
    columns = [
        "row_id",
        "eventid",
        "borough",
        "category",
        "start_time",
        "end_time",
        "segment_count",
    ]
    return permits.parse_intervals(study_permits).selectExpr(
        *columns, "array_join(items, '|') AS segments"
    )


def permit_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each held segment into its main street and two cross streets."""
    segment_columns = [
        "row_id",
        "eventid",
        "segment_no",
        "segment_count",
        "segment",
        "parsed",
    ]
    return City(spark, data_dir).segments.select(
        *segment_columns, "main_street", "from_street", "to_street"
    )


def feed_page_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read up to 12 pages of 100 complaints, starting at offset 250."""
    feed = RawTables(spark, data_dir).read("service_requests")
    pagination = PaginationConfig(page_size=100, page_offset=250, max_pages=12)
    return paginate_table(
        feed.select("row_id", "unique_key", "created_date"), "row_id", pagination
    )


def stage_with_caller_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the complaint feed with a custom transform that adds each case's open duration."""

    def with_open_seconds(batch: DataFrame) -> DataFrame:
        parsed = batch.select(
            "row_id",
            "unique_key",
            ascii_label("agency").alias("agency"),
            evaluate_once(wall_clock("created_date")).alias("created"),
            wall_clock("closed_date").alias("closed"),
        )
        duration = f"{whole_seconds_between('created', 'closed')} AS open_seconds"
        return parsed.filter("created IS NOT NULL").selectExpr(
            *parsed.columns[:3], duration
        )

    store = create_store(spark)
    feed = RawTables(spark, data_dir).read("service_requests")
    extract.append_batch(store, "cases", feed, with_open_seconds)
    return store.read("cases")


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which paginated pulls completed and where incomplete ones should resume."""
    outcomes = pulls.get_fetch_outcomes(RawTables(spark, data_dir).read("feed_pages"))
    return pulls.summarize_pulls(pulls.trace_pagination(outcomes))


def page_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift between the feeds' observed and declared fields."""
    return pulls.profile_schema_drift(RawTables(spark, data_dir).read("feed_pages"))


def ingest_case_pages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the complaint records from the saved pages of completed pulls."""
    city = City(spark, data_dir, workspace=workspace)
    fetches = city.tables.read("feed_pages")
    return extract.ingest_pages(city.store("ingest_case_pages"), fetches, "cases").drop(
        "page_size"
    )


def case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each complaint, then upsert the records from later pulls."""
    tables = RawTables(spark, data_dir)
    case_store = CaseStore(create_store(spark))
    _, records = run_concurrently(
        spark,
        lambda: case_store.load(tables.read("service_requests")),
        lambda: extract.ingest_pages(
            create_store(spark), tables.read("feed_pages"), "cases"
        ),
    )
    case_store.merge(records)
    return case_store.current().select(*CASE_FIELDS, "action")


def permit_version_history(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Build the version history of each permit's dates and streets from its amendments."""
    city = City(spark, data_dir, workspace=workspace)
    return merge_permit_batch(
        city.store("permit_history"), city.tables.read("film_permits")
    )


def quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    workspace: str | None = None,
) -> DataFrame:
    """List every feed row and segment that the panel cannot use, with the reason.

    In strict mode, an unparseable timestamp, number or segment raises an error after the
    quarantine table is committed.
    """
    city = City(spark, data_dir, workspace=workspace)
    store = city.store("quarantined_rows")
    case_feed, permit_feed = map(city.tables.read, ("service_requests", "film_permits"))
    invalid_rows = faults.union_faults(
        faults.find_invalid_case_times(case_feed),
        faults.find_invalid_locations(
            cases.add_typed_columns(cases.filter_to_study(case_feed, city.study))
        ),
        faults.find_invalid_permit_times(permit_feed),
        faults.find_missing_street_texts(permits.in_study(permit_feed, city.study)),
        faults.find_malformed_segments(city.segments),
        faults.find_unlocated_segments(city.midpoints),
    )
    store.commit(replace={"quarantine": invalid_rows})
    if strict:
        faults.raise_on_parse_errors(store.read("quarantine"))
    return store.read("quarantine").drop("raw_values")


def feed_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each feed that reach the panel and those dropped at each step."""
    city = City(spark, data_dir).prepare("sites", "ground_index")
    common_args = (city.ground_index, city.panel_blocks, city.study)
    return feed_audit.count_case_outcomes(
        city.tables.read("service_requests"), *common_args
    ).union(
        feed_audit.count_permit_outcomes(
            city.tables.read("film_permits"), city.sites, *common_args
        )
    )


def late_case_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lateness of out-of-order complaints to size the refresh lookback window."""
    return feed_audit.measure_late_arrivals(
        RawTables(spark, data_dir).read("service_requests")
    )

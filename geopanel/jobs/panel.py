"""End-to-end job: extract both feeds, aggregate them by block and day, and publish the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.jobs import extract
from geopanel.jobs.basemap import Basemap
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import blocks, cases, faults, geocoding, panel, permits
from geopanel.plans.panel import PANEL_TABLE, RESULT_STORE
from geopanel.session import materialize, repartition_for_parsing, run_concurrently
from geopanel.sources.map_files import MapFiles, load_files_from_path
from geopanel.sources.store import Store
from geopanel.sources.tables import RawTables
from geopanel.study import Study


def run_panel_job(
    tables: RawTables,
    workspace: str,
    study: Study = Study(),
    *,
    case_feed: extract.Feed | None = None,
    permit_feed: extract.Feed | None = None,
    tax_map_geojson: str | MapFiles | None = None,
    intersections_geojson: str | MapFiles | None = None,
    refresh: bool = False,
    refresh_basemap: bool = False,
    strict: bool = False,
) -> Store:
    """Build the panel and return the store containing `PANEL_TABLE` and ``quarantine``.

    The two feed stages and the maps are committed independently. Later runs in the same workspace
    reuse completed stages with matching settings, so calling this again resumes an interrupted
    job. The panel is then overwritten at ``WORKSPACE/results/points_by_block``, partitioned by
    ``month``, where any Parquet reader sees only the latest run's rows.

    Args:
        tables: Default source for any input that is not overridden.
        case_feed, permit_feed: Feed overrides, such as feeds from a remote API.
        tax_map_geojson, intersections_geojson: GeoJSON files, or their path, to use as a map.
            Files that are malformed or use a different coordinate system are quarantined.
        refresh: Re-extract the feeds even if their stages are complete.
        refresh_basemap: Rebuild the intersection lookup and reload any map files.
        strict: Fail without modifying the results if any input cannot be parsed.
    """
    spark = tables.spark
    basemap = Basemap(tables, workspace, refresh_basemap)
    block_files, street_files = (
        load_files_from_path(spark, source) if isinstance(source, str) else source
        for source in (tax_map_geojson, intersections_geojson)
    )
    case_feed = case_feed or extract.table_feed(tables, "service_requests")
    permit_feed = permit_feed or extract.table_feed(tables, "film_permits")

    def prepare_cases() -> tuple[DataFrame, DataFrame]:
        staging_store = extract.stage_cases(spark, case_feed, workspace, study, refresh)
        typed_cases = cases.add_typed_columns(staging_store.read("rows"))
        errors = faults.union_faults(
            staging_store.read("quarantine"), faults.find_invalid_locations(typed_cases)
        )
        return typed_cases.filter(cases.HAS_LOCATION), errors

    def prepare_permits() -> tuple[DataFrame, DataFrame]:
        staging_store, street_index = run_concurrently(
            spark,
            lambda: extract.stage_permits(
                spark, permit_feed, workspace, study, refresh
            ),
            lambda: basemap.street_index(street_files),
        )
        return _build_filming_days(staging_store, street_index, study)

    def index_blocks() -> tuple[DataFrame, ShapeIndex]:
        tax_map = basemap.tax_map(block_files)
        return blocks.get_blocks_with_district(tax_map), blocks.feature_index(
            tax_map, study.radius
        )

    (
        (case_points, case_faults),
        (filming_days, permit_faults),
        (panel_blocks, block_index),
    ) = run_concurrently(spark, prepare_cases, prepare_permits, index_blocks)
    file_faults = (
        faults.report_rejected_map_files(*rejected)
        for rejected in basemap.refused_files().items()
    )
    quarantine = faults.union_faults(case_faults, permit_faults, *file_faults)
    if strict:
        faults.raise_on_parse_errors(quarantine)

    dense_panel = panel.build_dense_panel(
        panel_blocks,
        panel.count_activity(block_index, filming_days, case_points),
        study,
    )
    panel_with_month = dense_panel.selectExpr("*", "trunc(date, 'month') AS month")
    result_store = get_result_store(spark, workspace)
    result_store.publish(
        {PANEL_TABLE: panel_with_month, "quarantine": quarantine},
        notes={"study": study.as_note()},
        split_by={PANEL_TABLE: "month"},
    )
    return result_store


def get_result_store(spark: SparkSession, workspace: str) -> Store:
    """Return the store that `run_panel_job` writes its results to."""
    return Store(spark, f"{workspace}/{RESULT_STORE}")


def _build_filming_days(
    staging_store: Store, street_index: DataFrame, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Return daily filming locations for the staged permits, along with all permit feed errors."""
    staged_permits = staging_store.read("rows")
    segments = permits.segments(
        permits.parse_intervals(repartition_for_parsing(staged_permits))
    )
    geocoded = geocoding.midpoints(
        geocoding.filter_eligible_segments(segments, study.min_segments), street_index
    )
    columns = [
        "row_id",
        "segment_no",
        "segment",
        "start_time",
        "end_time",
        "from_node",
        "to_node",
    ]
    midpoints = materialize(geocoded.select(*columns, "x", "y"))
    errors = faults.union_faults(
        staging_store.read("quarantine"),
        faults.find_missing_street_texts(staged_permits),
        faults.find_malformed_segments(segments),
        faults.find_unlocated_segments(midpoints),
    )
    return permits.shooting_days(midpoints.filter(geocoding.IS_GEOCODED), study), errors

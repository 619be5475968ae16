"""The block-day panel of filming locations and complaints, with its variants and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.jobs import exports, extract
from geopanel.jobs.case_store import CaseStore, CountedCaseStore
from geopanel.jobs.panel import PANEL_TABLE, run_panel_job
from geopanel.operators.keyed import get_latest_records
from geopanel.plans import blocks, cases, geocoding, panel, permits
from geopanel.plans.city import City
from geopanel.session import materialize, new_workspace_path, run_concurrently
from geopanel.sources import geojson
from geopanel.sources.map_files import load_files_from_table
from geopanel.sources.store import create_store
from geopanel.sources.tables import RawTables
from geopanel.study import Study

RADII = (100, 200, 400, 800)


def activity_panel(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the full panel job to count nearby filming locations and complaints per block-day."""
    results = run_panel_job(
        RawTables(spark, data_dir), workspace or new_workspace_path(spark)
    )
    return results.read(PANEL_TABLE)


def panel_from_map_files(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the full panel job with the tax map and intersections loaded from GeoJSON files."""
    tables = RawTables(spark, data_dir)
    return run_panel_job(
        tables,
        workspace or new_workspace_path(spark),
        tax_map_geojson=load_files_from_table(tables, "tax_map_files"),
        intersections_geojson=load_files_from_table(tables, "intersection_files"),
    ).read(PANEL_TABLE)


def zone_activity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel for community districts instead of blocks."""
    city = City(spark, data_dir).prepare("shooting_days", "case_points")
    return panel.build_zone_panel(
        materialize(city.district_layer),
        {"permits": city.shooting_days, "cases_311": city.case_points},
        city.study,
        keys=["boro_cd"],
        kept=["borough", "file_id"],
        order=["file_id", "feature_no"],
        date="day",
    )


def panel_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full panel job, then refresh the same workspace with an autumn study window."""
    tables = RawTables(spark, data_dir)
    workspace = new_workspace_path(spark)
    run_panel_job(tables, workspace)
    autumn_study = Study(start="2023-9-1", end="2023-11-15")
    return run_panel_job(tables, workspace, autumn_study, refresh=True).read(
        PANEL_TABLE
    )


def block_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date spine: one row per block and study date, with the block's district."""
    city = City(spark, data_dir)
    return panel.build_date_spine(blocks.get_blocks(city.tax_map), city.study)


def block_case_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join tax map features to the complaints within the study radius."""
    city = City(spark, data_dir)
    return blocks.join_features_to_cases(
        city.tax_map, city.case_points, city.study.radius
    )


def chained_nearby_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a nearby complaint count per agency to the date spine; null where there are none."""
    city = City(spark, data_dir).prepare("feature_index", "case_points")
    date_spine = block_calendar(spark, data_dir)
    points = city.case_points
    agency_filters = {
        f"cases_{name.lower()}": points["agency"] == name
        for name in city.study.agencies
    }
    return panel.add_nearby_counts(
        date_spine, city.feature_index, points, agency_filters
    )


def corrected_activity_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a panel that counts the latest version of each permit and complaint once.

    Includes single-segment permits and those that only partly overlap the study window.
    """
    city = City(spark, data_dir)

    def build_latest_sites() -> DataFrame:
        latest_permits = get_latest_records(
            city.tables.read("film_permits"), "eventid", "row_id"
        )
        overlapping_permits = permits.filter_overlapping_study(
            latest_permits, city.study
        )
        geocoded = geocoding.geocode_permits(
            overlapping_permits, city.street_index, min_segments=1
        )
        return materialize(
            geocoded.select("row_id", "x", "y", "start_time", "end_time")
        )

    def build_latest_points() -> DataFrame:
        return materialize(
            cases.get_latest_case_points(
                city.tables.read("service_requests"), city.study
            )
        )

    spatial_index, sites, points = run_concurrently(
        spark, lambda: city.ground_index, build_latest_sites, build_latest_points
    )
    counts = panel.count_distinct_activity(spatial_index, sites, points, city.study)
    return panel.build_dense_panel(city.panel_blocks, counts, city.study)


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's totals across search radii."""
    city = City(spark, data_dir, Study(radius=max(RADII))).prepare(
        "shooting_days", "feature_index"
    )
    events = (city.shooting_days, city.case_points)
    return panel.compute_totals_by_radius(
        city.panel_blocks, city.feature_index, *events, RADII, city.study
    )


def borderline_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borderline matches per district to bound the discrepancy with a desktop GIS tool."""
    city = City(spark, data_dir).prepare("shooting_days", "feature_index")
    events = (city.shooting_days, city.case_points)
    return panel.count_borderline_pairs(city.panel_blocks, city.feature_index, *events)


def panel_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update complaint counts from later pulls and return the changed block-days."""
    city = City(spark, data_dir)
    store = create_store(spark)
    _, feature_index, records = run_concurrently(
        spark,
        lambda: CaseStore(store).load(city.tables.read("service_requests")),
        lambda: city.feature_index,
        lambda: extract.ingest_pages(
            create_store(spark), city.tables.read("feed_pages"), "cases"
        ),
    )
    case_store = CountedCaseStore(store, feature_index, city.panel_blocks, city.study)
    case_store.merge(records)
    return case_store.changes()


def panel_csv_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Save the panel as CSV files and read them back."""
    city = City(spark, data_dir, workspace=workspace)
    return exports.save_dataset(
        city.panel, city.store("panel_csv_export"), "csv", PANEL_TABLE
    )


def block_map_export(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export block geometries and totals as a GeoJSON layer, and list the exported features."""
    city = City(spark, data_dir, workspace=workspace)
    exported = exports.export_block_map(
        city.panel, city.tax_map, city.store("block_map_export")
    )
    shape_stats = geojson.measure_shapes(exported)
    return shape_stats.select(*exports.MAP_PROPERTIES, "ring_count", "position_count")

"""Shoot-level analyses of held streets, filming footprints and nearby complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans import blocks, routes, shoots
from geopanel.plans.city import City


def cases_during_shoots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaints near each permit while it was active, and a week earlier."""
    city = City(spark, data_dir).prepare("described_sites", "case_points")
    metric_columns = ["located_segments", "cases", "first_case_time", "week_before"]
    case_counts = shoots.count_cases_during_permits(
        city.described_sites, city.case_points, city.study
    )
    return case_counts.select("row_id", "eventid", "category", *metric_columns)


def permit_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare complaints near shoots by permit category, using a week earlier as the baseline."""
    city = City(spark, data_dir).prepare("described_sites", "case_points")
    case_counts = shoots.count_cases_during_permits(
        city.described_sites, city.case_points, city.study
    )
    return shoots.aggregate_category_impact(case_counts)


def last_shoot_before_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each complaint to the nearby shoot that started most recently before it."""
    city = City(spark, data_dir).prepare("sites", "case_points")
    return shoots.find_latest_prior_shoot(
        city.case_points, city.sites, city.study.radius
    )


def complaint_distance_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excess complaints decay with distance from a filming location."""
    city = City(spark, data_dir).prepare("shooting_days", "case_points")
    return shoots.compute_distance_decay(
        city.shooting_days, city.case_points, city.study
    )


def peak_street_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street segment's hold duration and peak number of concurrent permits."""
    return shoots.compute_peak_holds(City(spark, data_dir).located)


def segment_line_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filming exposure along each full held segment with midpoint-only exposure."""
    city = City(spark, data_dir)
    return shoots.compute_line_exposure(
        city.located, blocks.get_distinct_shapes(city.tax_map), city.study
    )


def segment_street_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each held segment along its own street's edges, between its two intersections."""
    city = City(spark, data_dir).prepare("routes")
    return routes.join_segment_routes(city.held, city.routes)


def street_path_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare filming exposure along routed street paths with straight-line exposure."""
    city = City(spark, data_dir).prepare("routes")
    shapes = blocks.get_distinct_shapes(city.tax_map)
    return routes.compute_path_exposure(
        city.held, city.routes, city.edges, shapes, city.study
    )


def filming_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detour distance around each held segment, given all closures on that day."""
    city = City(spark, data_dir).prepare("routes")
    return routes.compute_detours(city.held, city.routes, city.edges, city.study)


def filming_footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily area of the union of buffers around the filming locations."""
    city = City(spark, data_dir)
    return shoots.compute_daily_footprints(city.shooting_days, city.study.radius)

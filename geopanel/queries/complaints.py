"""Queries on complaint locations and closure times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans import blocks, complaints, districts, streets
from geopanel.plans.city import City


def nearest_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest intersection to each complaint, with no distance limit."""
    city = City(spark, data_dir)
    intersections = streets.intersections(
        city.node_names, city.tables.read("street_nodes")
    )
    named_nodes = streets.with_joined_names(
        streets.collect_street_names(city.node_names, intersections)
    )
    return complaints.find_nearest_intersections(city.case_points, named_nodes)


def district_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per district polygon and day, counting each complaint exactly once."""
    city = City(spark, data_dir)
    index = districts.build_district_index(city.district_outlines)
    return districts.count_cases_by_district(city.case_points, index)


def complaint_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense complaint clusters of arbitrary shape, regardless of block boundaries."""
    city = City(spark, data_dir)
    return complaints.cluster_by_density(city.case_points, city.study.radius)


def approx_block_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the complaint count near each block, with a distance tolerance of 25 feet."""
    city = City(spark, data_dir).prepare("feature_index", "case_points")
    all_blocks = blocks.get_blocks(city.tax_map)
    return complaints.approximate_block_counts(
        all_blocks, city.feature_index, city.case_points
    )


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct complaint locations by agency and month."""
    return complaints.estimate_distinct_locations(City(spark, data_dir).case_points)


def frequent_complaint_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the few locations that account for a large share of all complaints."""
    return complaints.find_frequent_locations(City(spark, data_dir).case_points)


def approx_closure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate closure time quantiles by complaint type, near filming and elsewhere."""
    city = City(spark, data_dir).prepare("shooting_days", "case_points")
    return complaints.compute_closure_quantiles(
        city.case_points, city.shooting_days, city.study.radius
    )

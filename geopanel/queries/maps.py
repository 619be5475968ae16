"""Geometry parsing, validation and spatial relationships for the tax map and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.jobs.basemap import Basemap
from geopanel.plans import adjacency, map_audit
from geopanel.plans.city import City
from geopanel.session import repartition_for_parsing
from geopanel.sources import geojson
from geopanel.sources.map_files import load_files_from_table
from geopanel.sources.tables import RawTables


def block_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tax map feature's GeoJSON and return its part counts and bounding box."""
    features = repartition_for_parsing(City(spark, data_dir).tax_map.drop("boro_cd"))
    return geojson.measure_shapes(geojson.parse_shapes(features))


def tax_map_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load a tax map from FeatureCollection files of any size, and measure each feature."""
    tables = RawTables(spark, data_dir)
    basemap = Basemap(tables, workspace)
    features = basemap.tax_map(load_files_from_table(tables, "tax_map_files")).drop(
        "ord"
    )
    return geojson.measure_shapes(geojson.parse_shapes(features))


def district_shapes(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Load district FeatureCollections, rejecting malformed files and any unsupported CRS."""
    boundaries = Basemap(RawTables(spark, data_dir), workspace).district_outlines()
    return geojson.measure_shapes(boundaries).drop("polygon_count", "ring_count")


def block_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the tax map for invalid geometry, duplicate block keys and conflicting districts."""
    return map_audit.audit_geometry(City(spark, data_dir).tax_map)


def block_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping features, which cause complaints to be double-counted."""
    return adjacency.find_overlaps(City(spark, data_dir).tax_map)


def block_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjacency graph of blocks that touch or face each other across a street."""
    return adjacency.neighbours(City(spark, data_dir).tax_map)


def assign_block_districts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Assign each feature the district containing most of its vertices; check the stated one."""
    enriched = Basemap(RawTables(spark, data_dir), workspace).enriched_tax_map()
    return enriched.select("ord", "stated_cd", "assigned_cd", "corners_held", "verdict")

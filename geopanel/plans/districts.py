"""Parse community district boundaries and assign blocks and complaints to districts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.functions.parsing import ascii_label, whole_number
from geopanel.operators.shape_index import ShapeIndex
from geopanel.session import repartition_for_parsing
from geopanel.sources import geojson


def extract_district_features(validated_files: DataFrame) -> DataFrame:
    """Extract ``boro_cd``, ``borough`` and ``geometry`` from each feature of the accepted files."""
    features = geojson.parse_features(
        geojson.explode_features(validated_files), "boro_cd string, borough string"
    )
    return features.withColumn("boro_cd", whole_number("boro_cd")).drop("feature")


def parse_district_boundaries(validated_files: DataFrame) -> DataFrame:
    """Extract the district features and parse their geometry into ``polygons``."""
    return geojson.parse_shapes(extract_district_features(validated_files))


def build_district_index(features: DataFrame) -> ShapeIndex:
    """Build a point-in-polygon index keyed by ``boro_cd``. Points on a boundary also match."""
    return ShapeIndex(
        _deduplicate_boundaries(features, "boro_cd"), ["boro_cd"], radius=0
    )


def build_borough_index(features: DataFrame, radius: float) -> ShapeIndex:
    """Index district boundaries by ``borough``, ignoring ASCII case and surrounding spaces."""
    normalized = features.withColumn("borough", ascii_label("borough"))
    return ShapeIndex(
        _deduplicate_boundaries(normalized, "borough"), ["borough"], radius
    )


def assign_districts(tax_map: DataFrame, district_index: ShapeIndex) -> DataFrame:
    """Assign each feature to the district that contains the most of its vertices.

    ``verdict`` compares ``assigned_cd`` with the feature's own code, renamed to ``stated_cd``.
    """
    vertices = geojson.parse_shapes(
        repartition_for_parsing(tax_map.select("ord", "geometry"))
    ).selectExpr("ord", "inline(flatten(flatten(polygons)))")
    vertex_counts = (
        district_index.near(vertices)
        .groupBy("ord", "boro_cd")
        .agg(*named_exprs(held="int(count(*))"))
    )
    assignments = vertex_counts.groupBy("ord").agg(
        *named_exprs(
            assigned_cd="min_by(boro_cd, struct(-held, boro_cd))", held="max(held)"
        )
    )
    verdict_expr = """CASE WHEN assigned_cd IS NULL THEN 'unassigned'
                      WHEN stated_cd IS NULL THEN 'filled'
                      WHEN stated_cd = assigned_cd THEN 'agrees' ELSE 'differs' END"""
    return (
        tax_map.withColumnRenamed("boro_cd", "stated_cd")
        .join(assignments, "ord", "left")
        .select(
            "*", *named_exprs(corners_held="coalesce(held, 0)", verdict=verdict_expr)
        )
        .drop("held")
    )


def count_cases_by_district(
    case_points: DataFrame, district_index: ShapeIndex
) -> DataFrame:
    """Count daily complaints by the lowest ``boro_cd`` that contains them, or null if none does.

    The points are read twice. The unmatched count is each day's total minus its matched count.
    """
    matched_deltas = (
        district_index.near(case_points.select("x", "y", "date"))
        .groupBy("x", "y", "date", "points")
        .agg(*named_exprs(boro_cd="min(boro_cd)"))
        .selectExpr(
            "date", "stack(2, boro_cd, points, NULL, -points) AS (boro_cd, cases)"
        )
    )
    return (
        matched_deltas.union(case_points.selectExpr("date", "NULL", "1L"))
        .groupBy("boro_cd", "date")
        .agg(*named_exprs(cases="sum(cases)"))
        .filter("cases > 0")
    )


def _deduplicate_boundaries(features: DataFrame, key: str) -> DataFrame:
    """Deduplicate boundaries per key to avoid processing repeated features."""
    valid_features = features.filter(f"{key} IS NOT NULL AND polygons IS NOT NULL")
    min_shape_id = named_exprs(shape_id="min(struct(file_id, feature_no))")
    return repartition_for_parsing(
        valid_features.groupBy(key, "polygons").agg(*min_shape_id)
    )

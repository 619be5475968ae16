"""The tax map: blocks, their districts and their shapes.

A block is keyed by ``boro`` and ``block``, and may consist of several tax map features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.operators.keyed import skew_join
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import zones
from geopanel.session import materialize, repartition_for_parsing, run_concurrently
from geopanel.sources.geojson import parse_shapes

BLOCK = ["boro", "block"]
HAS_BLOCK_KEY = "boro IS NOT NULL AND block IS NOT NULL"


def get_blocks(tax_map: DataFrame) -> DataFrame:
    """Return one row per block, with the first non-null ``boro_cd`` of its features, or null."""
    return zones.get_zones(tax_map, BLOCK, ["boro_cd"])


def get_blocks_with_district(tax_map: DataFrame) -> DataFrame:
    """Return the blocks that have a district. Only these are included in the panel."""
    return get_blocks(tax_map).filter("boro_cd IS NOT NULL")


def get_distinct_shapes(tax_map: DataFrame) -> DataFrame:
    """Return each block's ``polygons``; duplicates are parsed once and counted in ``features``."""
    return zones.distinct_shapes(tax_map, BLOCK)


def feature_index(tax_map: DataFrame, radius: float) -> ShapeIndex:
    """Build a spatial index in which a point matches each feature of a block separately."""
    return zones.feature_index(tax_map, BLOCK, radius)


def ground_index(tax_map: DataFrame, radius: float) -> ShapeIndex:
    """Build a spatial index that matches a point once per block, across all of its features."""
    return ShapeIndex(get_distinct_shapes(tax_map), BLOCK, radius)


def join_features_to_cases(
    tax_map: DataFrame, case_points: DataFrame, radius: float
) -> DataFrame:
    """Left join each tax map feature to the ``row_id`` and ``date`` of cases within ``radius``.

    The spatial join runs on distinct locations; the cases are joined back afterwards.
    """
    feature_keys = ["ord", *BLOCK]
    shapes = parse_shapes(repartition_for_parsing(tax_map)).selectExpr(
        "*", "ord AS shape_id"
    )
    index, cases = run_concurrently(
        tax_map.sparkSession,
        lambda: ShapeIndex(shapes, feature_keys, radius),
        lambda: materialize(case_points.select("row_id", "date", "x", "y")),
    )
    nearby_features = materialize(
        index.near(cases.select("x", "y")).select("x", "y", *feature_keys)
    )
    unmatched = tax_map.select(*feature_keys).join(
        nearby_features.select("ord").distinct(), "ord", "left_anti"
    )
    matched = skew_join(cases, nearby_features, ["x", "y"]).select(
        *feature_keys, "row_id", "date"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)

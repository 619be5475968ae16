"""Tax map audit: invalid geometry, feature sizes, duplicate keys and conflicting districts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions import geometry
from geopanel.functions.columns import named_exprs
from geopanel.functions.geometry import EDGE, Point
from geopanel.operators.keyed import skew_join
from geopanel.operators.proximity import (
    OTHER_EDGE,
    find_segment_candidates,
    explode_shape_edges,
)
from geopanel.plans.blocks import BLOCK, HAS_BLOCK_KEY
from geopanel.session import materialize, repartition_for_parsing
from geopanel.sources.geojson import parse_shapes


def audit_geometry(tax_map: DataFrame) -> DataFrame:
    """Report each feature's ``status``, size (if valid) and block key's row and district counts."""
    with_missing_flag = repartition_for_parsing(tax_map).selectExpr(
        "*", "geometry IS NULL AS missing"
    )
    shapes = materialize(parse_shapes(with_missing_flag))
    key_counts = (
        tax_map.filter(HAS_BLOCK_KEY)
        .groupBy(*BLOCK)
        .agg(*named_exprs(key_rows="count(*)", key_districts="count(DISTINCT boro_cd)"))
    )
    status_expr = """CASE WHEN missing THEN 'missing' WHEN area IS NULL THEN 'unusable'
                     WHEN crossing THEN 'self_crossing' ELSE 'ok' END AS status"""
    return (
        skew_join(shapes.select("ord", *BLOCK, "missing"), key_counts, BLOCK, "left")
        .join(_compute_area_and_perimeter(shapes), "ord", "left")
        .join(_find_self_intersections(shapes), "ord", "left")
        .selectExpr(
            "ord",
            status_expr,
            "if(status = 'ok', area, NULL) AS area_sqft",
            "if(status = 'ok', perimeter, NULL) AS perimeter_ft",
            "key_rows",
            "key_districts",
        )
    )


def _compute_area_and_perimeter(shapes: DataFrame) -> DataFrame:
    """Compute ``perimeter`` and shoelace ``area``, using each ring's first vertex as the origin."""
    cross_product = geometry.orientation(EDGE, Point("origin.x", "origin.y"))
    return (
        shapes.selectExpr("ord", "posexplode(polygons) AS (part, rings)")
        .selectExpr("ord", "part", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr("*", "ring[0] AS origin", f"inline({geometry.ring_edges('ring')})")
        .groupBy("ord", "part", "ring_no")
        .agg(
            *named_exprs(
                area=f"abs(sum({cross_product})) / 2",
                length="sum(hypot(x2 - x1, y2 - y1))",
            )
        )
        .groupBy("ord")
        .agg(
            *named_exprs(
                area="sum(if(ring_no = 0, area, -area))", perimeter="sum(length)"
            )
        )
    )


def _find_self_intersections(shapes: DataFrame) -> DataFrame:
    edges = explode_shape_edges(shapes, "ord")
    return (
        find_segment_candidates(edges, edges, gap=0, on=["ord", "ring_no"])
        .filter(geometry.segments_cross(EDGE, OTHER_EDGE))
        .selectExpr("ord", "true AS crossing")
        .distinct()
    )

"""Analyses of complaint locations and time to closure, independent of the panel."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from geopanel.functions.clock import seconds_between
from geopanel.functions.columns import double_literal, evaluate_once, named_exprs
from geopanel.functions.parsing import wall_clock
from geopanel.operators.density import find_density_clusters
from geopanel.operators.keyed import skew_join
from geopanel.operators.nearest import find_nearest
from geopanel.operators.proximity import as_sites, join_within_radius
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans.blocks import BLOCK
from geopanel.plans.cases import HAS_LOCATION, deduplicate_cases
from geopanel.session import materialize, run_concurrently

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def find_nearest_intersections(
    case_points: DataFrame, intersections: DataFrame
) -> DataFrame:
    """Return the nearest intersection's ``nodeid``, distance and ``streets`` for each complaint."""
    cases, nodes = run_concurrently(
        case_points.sparkSession,
        lambda: materialize(deduplicate_cases(case_points, "x", "y")),
        lambda: materialize(intersections.filter(HAS_LOCATION)),
    )
    nearest_nodes = skew_join(
        find_nearest(cases, nodes, "nodeid"),
        nodes.select("nodeid", "streets"),
        ["nodeid"],
    )
    return skew_join(cases, nearest_nodes, ["x", "y"], "left").selectExpr(
        "row_id", "nodeid", "distance AS distance_ft", "streets"
    )


def cluster_by_density(
    case_points: DataFrame, radius: float, min_cases: int = 30
) -> DataFrame:
    """Return each complaint's density-based cluster and ``role`` (core, border or noise)."""
    cases = materialize(deduplicate_cases(case_points, "x", "y"))
    locations = cases.groupBy("x", "y").agg(
        *named_exprs(weight="count(*)", first_id="min(row_id)")
    )
    clustered = find_density_clusters(locations, radius, min_cases)
    return skew_join(cases, clustered, ["x", "y"], "left").selectExpr(
        "row_id", "coalesce(role, 'noise') AS role", "cluster_id"
    )


def approximate_block_counts(
    blocks: DataFrame,
    feature_index: ShapeIndex,
    case_points: DataFrame,
    tolerance: float = 25.0,
) -> DataFrame:
    """Estimate the number of complaints near each block by snapping them to a grid.

    Each point moves by less than ``tolerance``. The spatial join then scales with the city's area
    instead of the number of complaints.
    """
    grid_spacing = double_literal(0.99 * math.sqrt(2) * tolerance)
    snapped = case_points.selectExpr(
        *(
            f"rint({axis} / {grid_spacing}) * {grid_spacing} AS {axis}"
            for axis in ("x", "y")
        )
    )
    counts = (
        feature_index.near(snapped)
        .groupBy(*BLOCK)
        .agg(*named_exprs(cases="sum(points * features)"))
    )
    blocks_with_counts = blocks.join(counts, BLOCK, "left")
    return blocks_with_counts.selectExpr(*BLOCK, "coalesce(cases, 0) AS approx_cases")


def estimate_distinct_locations(case_points: DataFrame) -> DataFrame:
    """Return exact complaint counts and estimated distinct locations, cubed by agency and month.

    One HyperLogLog sketch is built per agency and month, and the totals merge those sketches.
    """
    sketch_expr = f"hll_sketch_agg(xxhash64(x + 0D, y + 0D), {SKETCH_BITS})"
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch))"
    return (
        case_points.groupBy("agency", *named_exprs(month="trunc(date, 'month')"))
        .agg(*named_exprs(cases="count(*)", sketch=sketch_expr))
        .cube("agency", "month")
        .agg(*named_exprs(cases="sum(cases)", approx_locations=estimate_expr))
    )


def find_frequent_locations(
    case_points: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the locations with at least ``min_share`` of all complaints, and their counts."""
    counts = materialize(
        case_points.groupBy("x", "y").agg(*named_exprs(approx_cases="count(*)"))
    )
    total = counts.selectExpr("sum(approx_cases)").scalar()
    return counts.withColumn("total_cases", total).filter(
        f"approx_cases >= {double_literal(min_share)} * total_cases"
    )


def compute_closure_quantiles(
    case_points: DataFrame, shooting_days: DataFrame, radius: float
) -> DataFrame:
    """Compute quantiles of hours to closure, by complaint type and same-day filming nearby."""
    hours_expr = (
        f"double({seconds_between('created_time', 'closed_time')}) / 3600 AS hours"
    )
    join_keys = ["x", "y", "date"]
    closed_cases = materialize(
        case_points.withColumn("closed_time", evaluate_once(wall_clock("closed_date")))
        .filter("closed_time >= created_time")
        .selectExpr("complaint_type", *join_keys, hours_expr)
    )
    near_filming = join_within_radius(
        closed_cases.select(*join_keys).distinct(),
        as_sites(shooting_days, "date"),
        radius,
        ["date"],
        "left_semi",
    )
    quantiles_expr = (
        f"approx_percentile(hours, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        skew_join(
            closed_cases,
            near_filming.selectExpr("*", "true AS near"),
            join_keys,
            "left",
        )
        .groupBy("complaint_type", *named_exprs(near_filming="near IS NOT NULL"))
        .agg(*named_exprs(cases="count(*)", q=quantiles_expr))
        .select("*", *named_exprs(p50_hours="q[0]", p90_hours="q[1]", p99_hours="q[2]"))
        .drop("q")
    )

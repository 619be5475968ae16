"""Panel analyses on the block adjacency graph: hotspots, filming zones and spillover.

``neighbours`` comes from `geopanel.plans.adjacency.neighbours` and may be read several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.operators.components import with_components
from geopanel.operators.keyed import skew_join
from geopanel.plans.adjacency import NEIGHBOUR_KEYS
from geopanel.plans.blocks import BLOCK
from geopanel.plans.lift import (
    IS_COMPARABLE,
    EXCESS_CASES_PER_DAY_EXPR,
    compute_lift_by_exposure,
)
from geopanel.session import materialize


def compute_hotspot_scores(
    block_lifts: DataFrame, neighbours: DataFrame, threshold: float = 1.96
) -> DataFrame:
    """Compute each comparable block's Getis-Ord Gi* score for excess complaints per filming day."""
    block_values = materialize(
        block_lifts.filter(IS_COMPARABLE).selectExpr(
            *BLOCK, f"{EXCESS_CASES_PER_DAY_EXPR} AS value"
        )
    )
    city_stats = block_values.selectExpr(
        """struct(double(count(*)) AS n, avg(value) AS mean,
        if(min(value) = max(value), 0D, stddev_pop(value)) AS sd)"""
    )
    neighbour_values = skew_join(
        neighbours, block_values.toDF(*NEIGHBOUR_KEYS, "value"), NEIGHBOUR_KEYS
    )
    std_error_expr = (
        "city.sd * sqrt(try_divide(members * (city.n - members), city.n - 1))"
    )
    z_threshold = double_literal(threshold)
    return (
        block_values.selectExpr("*", "true AS own")
        .union(neighbour_values.selectExpr(*BLOCK, "value", "false"))
        .groupBy(*BLOCK)
        .agg(
            *named_exprs(
                members="count(*)", total="sum(value)", comparable="bool_or(own)"
            )
        )
        .filter("comparable")
        .withColumn("city", city_stats.scalar())
        .selectExpr(
            *BLOCK,
            "members",
            f"try_divide(total - members * city.mean, {std_error_expr}) AS z_score",
            f"if(z_score > {z_threshold}, 'hot', if(z_score < -{z_threshold}, 'cold', 'none')) AS spot",
        )
    )


def filming_zones(panel: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Find each day's connected components of filmed blocks, labelled by their lowest block key."""
    node_expr = "concat_ws(' ', unix_date(date), boro, block) AS node"
    filmed_blocks = materialize(panel.filter("permits > 0").selectExpr("*", node_expr))
    nodes = filmed_blocks.select(*BLOCK, "date", "node")
    undirected_pairs = neighbours.filter(
        "(boro, block) < (neighbour_boro, neighbour_block)"
    )
    edges = skew_join(
        skew_join(undirected_pairs, nodes, BLOCK),
        nodes.toDF(*NEIGHBOUR_KEYS, "date", "other"),
        [*NEIGHBOUR_KEYS, "date"],
    )
    agg_exprs = {
        "blocks": "count(*)",
        "districts": "count(DISTINCT boro_cd)",
        "permits": "sum(permits)",
        "cases_311": "sum(cases_311)",
    }
    return (
        with_components(filmed_blocks, "node", edges.select("node", "other"))
        .groupBy("date", "component")
        .agg(*named_exprs(first="min(struct(boro, block))", **agg_exprs))
        .select("date", "first.*", *agg_exprs)
    )


def compute_spillover(
    panel: DataFrame, neighbours: DataFrame, max_hops: int = 5
) -> DataFrame:
    """Compute lift by ``hops`` to the nearest filmed block; ``max_hops + 1`` means out of range.

    The breadth-first search covers 64 days at once. Each block has one bitmask per distance, marking
    days with filming within that distance. Each step propagates the latest mask to its neighbours.
    """
    mask_keys = [*BLOCK, "word"]
    block_days = materialize(
        panel.selectExpr(
            *BLOCK,
            "permits",
            "cases_311",
            "shiftright(unix_date(date), 6) AS word",
            "shiftleft(1L, unix_date(date) & 63) AS bit",
        )
    )
    masks = (
        block_days.filter("permits > 0")
        .groupBy(*mask_keys)
        .agg(*named_exprs(within_0="bit_or(bit)"))
    )
    nodes = neighbours.select(*BLOCK).union(masks.select(*BLOCK)).distinct()
    edges = materialize(
        neighbours.selectExpr(*BLOCK, *NEIGHBOUR_KEYS, "false AS stays").union(
            nodes.selectExpr(*BLOCK, *BLOCK, "true")
        )
    )
    for hop in range(max_hops):
        prior_mask_exprs = {
            f"within_{k}": f"bit_or(if(stays, within_{k}, 0L))" for k in range(hop + 1)
        }
        masks = (
            skew_join(
                edges,
                masks.withColumnsRenamed(dict(zip(BLOCK, NEIGHBOUR_KEYS))),
                NEIGHBOUR_KEYS,
            )
            .groupBy(*mask_keys)
            .agg(
                *named_exprs(
                    **prior_mask_exprs, **{f"within_{hop + 1}": f"bit_or(within_{hop})"}
                )
            )
        )
    when_clauses = " ".join(
        f"WHEN within_{k} & bit != 0 THEN {k}" for k in range(max_hops + 1)
    )
    hops_expr = f"CASE {when_clauses} ELSE {max_hops + 1} END AS hops"
    return compute_lift_by_exposure(
        block_days.join(masks, mask_keys, "left").selectExpr("*", hops_expr), "hops"
    )

"""Exact nearest-neighbour search with no distance limit.

Most points are matched by a single grid join. Widening that join for the rest would pair an
offshore point with every target. Unmatched points instead traverse a bounding box hierarchy,
pruning boxes that are farther away than the nearest target found so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.functions.geometry import ROW_POINT, squared_distance_to_box
from geopanel.operators import grid
from geopanel.operators.proximity import (
    SITE,
    SQUARED_DISTANCE_TO_SITE,
    join_within_radius,
)
from geopanel.session import materialize, run_concurrently

TYPICAL_DISTANCE = 400.0

_BITS_PER_LEVEL = 3
_MAX_CELL_INDEX = 2**40


def find_nearest(
    points: DataFrame,
    targets: DataFrame,
    key: str,
    usual_distance: float = TYPICAL_DISTANCE,
) -> DataFrame:
    """Return the nearest target's key and ``distance`` for each distinct point (``x``, ``y``).

    Ties are broken by the lowest key. The result is empty if there are no targets.
    ``usual_distance`` affects performance only.
    """
    sites = materialize(
        targets.groupBy(*named_exprs(site_x="x", site_y="y")).agg(
            *named_exprs(_key=f"min({key})")
        )
    )
    candidates = join_within_radius(
        points.select("x", "y").distinct(), sites, usual_distance, how="left"
    )
    nearest, (leaves, height) = run_concurrently(
        points.sparkSession,
        lambda: materialize(_select_closest(candidates)),
        lambda: _build_leaf_cells(sites, 2 * usual_distance),
    )
    matched = nearest.filter("_key IS NOT NULL")
    unmatched = nearest.filter("_key IS NULL").select("x", "y")
    if height:
        matched = matched.union(
            _select_closest(_find_candidate_sites(unmatched, leaves, height))
        )
    return matched.withColumnRenamed("_key", key)


def _select_closest(pairs: DataFrame) -> DataFrame:
    closest_expr = f"min(struct({SQUARED_DISTANCE_TO_SITE}, _key, site_x, site_y))"
    return (
        pairs.groupBy("x", "y")
        .agg(*named_exprs(_best=closest_expr))
        .selectExpr(
            "x",
            "y",
            "_best._key",
            "hypot(x - _best.site_x, y - _best.site_y) AS distance",
        )
    )


def _build_leaf_cells(sites: DataFrame, cell_size: float) -> tuple[DataFrame, int]:
    """Return the sites with zero-based leaf cell indices, and the height of the hierarchy."""
    column, row = (
        f"greatest(least({grid.cell_index(axis, double_literal(cell_size))}, {_MAX_CELL_INDEX}),"
        f" -{_MAX_CELL_INDEX})"
        for axis in SITE
    )
    bound_exprs = [f"{agg}({cell})" for agg in ("min", "max") for cell in (column, row)]
    west, south, east, north = sites.selectExpr(*bound_exprs).first()
    if west is None:
        return sites, 0
    bits = max(east - west, north - south, 1).bit_length()
    leaves = sites.selectExpr(
        "*", f"{column} - {west} AS _column", f"{row} - {south} AS _row"
    )
    return leaves, -(-bits // _BITS_PER_LEVEL)


def _find_candidate_sites(
    points: DataFrame, leaves: DataFrame, height: int
) -> DataFrame:
    """Join each point to the sites in every leaf cell that may contain its nearest neighbour."""
    cell_key = ["_column", "_row"]
    children_per_axis = 2**_BITS_PER_LEVEL
    box_aggs = named_exprs(
        min_x="min(site_x)",
        min_y="min(site_y)",
        max_x="max(site_x)",
        max_y="max(site_y)",
        site_x="min_by(site_x, _key)",
        site_y="min_by(site_y, _key)",
    )
    frontier = points.selectExpr(
        "x", "y", "0L AS _column", "0L AS _row", "double(NULL) AS _bound"
    )
    for level in reversed(range(height)):
        ancestor_cell = {
            name: f"shiftright({name}, {level * _BITS_PER_LEVEL})" for name in cell_key
        }
        boxes = (
            leaves.select("_key", *SITE, *named_exprs(**ancestor_cell))
            .groupBy(*cell_key)
            .agg(*box_aggs)
        )
        frontier = (
            frontier.selectExpr(
                "*", f"explode(sequence(0, {children_per_axis**2 - 1})) AS _child"
            )
            .selectExpr(
                "x",
                "y",
                "_bound",
                f"_column * {children_per_axis} + _child % {children_per_axis} AS _column",
                f"_row * {children_per_axis} + _child DIV {children_per_axis} AS _row",
            )
            .join(boxes, cell_key)
            .selectExpr("*", f"{squared_distance_to_box(ROW_POINT)} AS _least")
            .filter("_bound IS NULL OR _least <= _bound")
            .selectExpr(
                "x",
                "y",
                *cell_key,
                "_least",
                f"min(least(_bound, {SQUARED_DISTANCE_TO_SITE})) OVER (PARTITION BY x, y) AS _bound",
            )
            .filter("_least <= _bound")
            .drop("_least")
        )
    return frontier.join(leaves, cell_key)

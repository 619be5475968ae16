"""Exact grid-based density clustering (DBSCAN), following Gunawan (2013) and Gan and Tao (2015).

Cells are sized so that any two points in a cell are within the radius. Every point in a cell with
enough weight is therefore a core point, and only points in sparse cells need a neighbour count.
Clusters are connected components of cells, not points, which avoids all-pairs joins in dense areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.functions.geometry import (
    ROW_POINT,
    Point,
    squared_distance,
    squared_distance_to_box,
)
from geopanel.operators.components import with_components
from geopanel.operators.keyed import skew_join
from geopanel.operators.proximity import SQUARED_DISTANCE_TO_SITE, join_within_radius
from geopanel.session import materialize

_CELL_KEY = ["_i", "_j"]
# Keeps a cell's diagonal below the radius, and points within the radius at most two cells apart.
_SIDE_PER_RADIUS = 0.7
_FORWARD_CELL_OFFSETS = [
    (i, j) for i in range(3) for j in range(-2, 3) if (i, j) > (0, 0)
]


def find_density_clusters(
    locations: DataFrame, radius: float, min_weight: int
) -> DataFrame:
    """Return ``x``, ``y``, ``role`` and ``cluster_id`` for each location that is not noise.

    ``locations`` has distinct ``x`` and ``y``, each with a ``weight`` and a ``first_id``. A
    location is ``core`` if the weight within the radius, including its own, reaches ``min_weight``.
    A cluster's ID is the lowest ``first_id`` of its core points. A non-core location within the
    radius of a core point is ``border`` and joins the neighbouring cluster with the lowest ID.
    """
    if radius <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    cell_size = double_literal(radius * _SIDE_PER_RADIUS)
    cell_cols = named_exprs(
        _i=f"rint(x / {cell_size}) + 0D", _j=f"rint(y / {cell_size}) + 0D"
    )
    gridded = materialize(locations.select("*", *cell_cols))
    marked = materialize(_mark_core_points(gridded, radius, min_weight))
    cores = marked.filter("_core").selectExpr("*", f"{_cell_id('_i', '_j')} AS _cell")

    members = materialize(
        with_components(cores, "_cell", _find_connected_cells(cores, radius)).select(
            "x", "y", "first_id", "component"
        )
    )
    cluster_ids = members.groupBy("component").agg(
        *named_exprs(cluster_id="min(first_id)")
    )
    clustered = skew_join(members, cluster_ids, ["component"]).select(
        "x", "y", "cluster_id"
    )
    non_cores = marked.filter("NOT _core").selectExpr("x AS site_x", "y AS site_y")
    borders = (
        join_within_radius(clustered, non_cores, radius)
        .groupBy("site_x", "site_y")
        .agg(*named_exprs(role="'border'", cluster_id="min(cluster_id)"))
    )
    return clustered.selectExpr("x", "y", "'core' AS role", "cluster_id").union(borders)


def _mark_core_points(
    locations: DataFrame, radius: float, min_weight: int
) -> DataFrame:
    is_dense = f"sum(weight) >= {int(min_weight)}"
    marked = skew_join(
        locations,
        locations.groupBy(*_CELL_KEY).agg(*named_exprs(_core=is_dense)),
        _CELL_KEY,
    )
    passthrough_cols = ["first_id", *_CELL_KEY]
    sparse_points = marked.filter("NOT _core").selectExpr(
        "x AS site_x", "y AS site_y", *passthrough_cols
    )
    sparse_marked = (
        join_within_radius(locations.select("x", "y", "weight"), sparse_points, radius)
        .groupBy(*sparse_points.columns)
        .agg(*named_exprs(_core=is_dense))
    )
    return (
        marked.filter("_core")
        .select("x", "y", *passthrough_cols, "_core")
        .union(sparse_marked)
    )


def _find_connected_cells(cores: DataFrame, radius: float) -> DataFrame:
    """Return the pairs of cells that have core points within ``radius`` of each other.

    A cell's bounding box prunes candidates, and its four extreme core points usually confirm an edge.
    Only unresolved pairs compare core points, using a semi join that stops at the first match.
    """
    radius_sq = double_literal(radius**2)
    cell_bounds = cores.groupBy(*_CELL_KEY).agg(
        *named_exprs(
            min_x="min(x)",
            max_x="max(x)",
            min_y="min(y)",
            max_y="max(y)",
            west_y="min_by(y, x)",
            east_y="max_by(y, x)",
            south_x="min_by(x, y)",
            north_x="max_by(x, y)",
        )
    )
    extreme_points = [
        Point("min_x", "west_y"),
        Point("max_x", "east_y"),
        Point("south_x", "min_y"),
        Point("north_x", "max_y"),
    ]
    is_confirmed = " OR ".join(
        f"{squared_distance(ROW_POINT, core)} <= {radius_sq}" for core in extreme_points
    )
    neighbour_cells = ", ".join(
        f"struct(_i + {i} AS _i, _j + {j} AS _j)" for i, j in _FORWARD_CELL_OFFSETS
    )
    probes = cores.selectExpr(
        "x", "y", "_cell AS a", f"inline(array({neighbour_cells}))"
    )
    candidates = materialize(
        skew_join(probes, cell_bounds, _CELL_KEY)
        .filter(f"{squared_distance_to_box(ROW_POINT)} <= {radius_sq}")
        .selectExpr(
            "x", "y", "a", f"{_cell_id('_i', '_j')} AS b", f"{is_confirmed} AS _proven"
        )
    )
    confirmed = candidates.filter("_proven").select("a", "b").distinct()
    unresolved = skew_join(
        candidates.filter("NOT _proven"), confirmed, ["a", "b"], "left_anti"
    )
    members = cores.selectExpr("_cell", "x AS site_x", "y AS site_y")
    matched = unresolved.join(
        members,
        expr(f"b = _cell AND {SQUARED_DISTANCE_TO_SITE} <= {radius_sq}"),
        "left_semi",
    )
    return confirmed.union(matched.select("a", "b").distinct())


def _cell_id(i: str, j: str) -> str:
    return f"concat({i}, ' ', {j})"

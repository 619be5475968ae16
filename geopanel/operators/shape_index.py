"""Spatial join of points to the shapes that contain them or lie within a radius.

Based on the partition-based spatial-merge join (Patel and DeWitt, SIGMOD 1996). Boundaries are
split into short edge chains, and each chain is replicated to the grid cells that need it: those
near it, and those west of it, from which an eastward ray may cross it. Points are then sort-merge
joined to chains on the cell key. Row size is independent of shape size, and every step runs in
generated code. Only the chains of oversized shapes are broadcast, and only if their count is small.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from geopanel.functions import geometry
from geopanel.functions.columns import array_literal, double_literal, named_exprs
from geopanel.functions.geometry import EDGE, ROW_POINT, Point
from geopanel.operators import grid
from geopanel.operators.keyed import distinct_join_keys
from geopanel.session import materialize

CELL_SIZE = 800.0
EDGES_PER_CHAIN = 24
MAX_BROADCAST_EDGE_CHAINS = 20_000
POINTS_PER_TASK = 30_000

# Hash identifying the 8x8 tile of grid cells that contains a cell.
_TILE_HASH_EXPR = "xxhash64(shiftright(_column, 3), shiftright(_row, 3)) AS _patch"
_QUERY_POINT = Point("_x", "_y")


class ShapeIndex:
    """A grid index of shapes, built once and reused for spatial joins at a fixed radius.

    Args:
        shapes: Rows with ``polygons``, a unique ``shape_id`` and the key columns. Rows without
            polygons never match.
        keys: The columns that identify a shape. Rows with equal keys are treated as one shape.
        radius: The maximum match distance, inclusive. 0 means inside or on the boundary.
        cell_size: The side length of a grid cell. It affects performance only.
    """

    def __init__(
        self,
        shapes: DataFrame,
        keys: Sequence[str],
        radius: float,
        cell_size: float = CELL_SIZE,
    ) -> None:
        self.keys = list(keys)
        self.radius = radius
        self._reach = grid.reach(radius)
        self._size = grid.cell_size_at_level("_level", cell_size)
        self._tiles = materialize(self._chains_by_cell(shapes, cell_size))
        self._levels = grid.collect_distinct_levels(self._tiles)
        self._coarse_chains = (
            self._tiles.filter("_level > 0").count() if self._levels[-1] else 0
        )

    def near(self, points: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Join each distinct row of ``points`` to the shapes within the radius of its x and y.

        The result has the point columns, the shape keys, ``squared_distance`` (0 inside) and
        ``points``, the number of identical input rows. Rows are deduplicated before the join, so a
        heavily repeated location is tested once. Adaptive query execution splits cells that are
        skewed by many distinct locations.

        If ``num_tasks`` is given, the data is instead partitioned by tile. Each task aggregates its
        own point-shape pairs without shuffling them, and an extra ``task`` column holds its ID.
        """
        squared_radius = double_literal(self.radius**2)
        squared_distance = geometry.squared_distance_to_segment(_QUERY_POINT, EDGE)
        crosses = geometry.ray_crosses(_QUERY_POINT, EDGE)
        # Skip an edge whose closest point is its end vertex: the next edge starts there.
        is_close = f"NOT {geometry.lies_past_end(_QUERY_POINT, EDGE)} AND {squared_distance} <= {squared_radius}"
        # Each ray crossing XORs in its polygon's 64-bit tag. A nonzero result means some polygon
        # was crossed an odd number of times, so one aggregate tests all polygons of a shape.
        is_inside = f"bit_xor(if({crosses}, _tag, 0L)) != 0"
        point_counts = points.groupBy(*points.columns).agg(
            *named_exprs(points="count(*)")
        )
        if num_tasks:
            chains = self._join_by_patch(point_counts, num_tasks)
            pair_keys = [*point_counts.columns, *self.keys, "task"]
        else:
            chains = self._join_by_cell(point_counts)
            pair_keys = [*point_counts.columns, *self.keys]
        return (
            self._with_edges(chains)
            .filter(f"{is_close} OR {crosses}")
            .groupBy(*pair_keys)
            .agg(
                *named_exprs(
                    squared_distance=f"if({is_inside}, 0D, min({squared_distance}))"
                )
            )
            .filter(f"squared_distance <= {squared_radius}")
        )

    def sums_near(
        self,
        points: DataFrame,
        zone: Sequence[str],
        group_cols: Sequence[str],
        **values: str,
    ) -> DataFrame:
        """Sum each named SQL expression over the output of `near`, by ``zone`` and ``group_cols``.

        ``zone`` is a subset of the shape keys and ``group_cols`` a subset of the point columns.
        Only partial sums are shuffled, and the task count scales with the number of points, so
        per-task memory does not grow with the size of the city. The result is partitioned by zone.
        """
        points = materialize(points)
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(math.ceil(points.count() / POINTS_PER_TASK), parallelism)
        return (
            self.near(points, num_tasks)
            .groupBy("task", *zone, *group_cols)
            .agg(
                *named_exprs(**{name: f"sum({expr})" for name, expr in values.items()})
            )
            .repartition(num_tasks, *zone)
            .groupBy(*zone, *group_cols)
            .agg(*named_exprs(**{name: f"sum({name})" for name in values}))
        )

    def around(self, points: DataFrame) -> ShapeIndex:
        """Return a copy pruned to the cells of a small point set, to avoid shuffling the rest."""
        cells = distinct_join_keys(self._in_cells(points, self._levels), *grid.CELL_KEY)
        pruned_index = copy.copy(self)
        pruned_index._tiles = self._tiles.join(cells, grid.CELL_KEY, "left_semi")
        return pruned_index

    def _in_cells(self, points: DataFrame, levels: Sequence[int]) -> DataFrame:
        cell_cols = named_exprs(
            _column=grid.cell_index("x", self._size),
            _row=grid.cell_index("y", self._size),
        )
        points_by_level = points.selectExpr(
            "*", f"explode({array_literal(levels)}) AS _level"
        )
        return points_by_level.select("*", *cell_cols)

    def _join_by_patch(self, points: DataFrame, num_tasks: int) -> DataFrame:
        """Join points to the edge chains in their cells at all grid levels, partitioned by tile.

        Points in a skewed tile are salted across several tasks, with its chains replicated to each.
        """
        tiled_points = materialize(
            self._in_cells(points, [0])
            .selectExpr("*", _TILE_HASH_EXPR)
            .drop(*grid.CELL_KEY)
        )
        salt_count = named_exprs(
            _shares=f"least(ceil(count(*) / {POINTS_PER_TASK}), {num_tasks})"
        )
        # There is at most one skewed tile for every `POINTS_PER_TASK` points.
        skewed_tiles = materialize(
            tiled_points.groupBy("_patch").agg(*salt_count).filter("_shares > 1")
        )

        def assign_tasks(df: DataFrame, salt_expr: str) -> DataFrame:
            return (
                df.join(broadcast(skewed_tiles), "_patch", "left")
                .fillna(1, "_shares")
                .select("*", *named_exprs(_share=salt_expr))
                .select(
                    "*",
                    *named_exprs(
                        task=f"int((pmod(_patch, {num_tasks}) + _share) % {num_tasks})"
                    ),
                )
                .drop("_patch", "_shares", "_share")
            )

        probes = self._in_cells(
            assign_tasks(tiled_points, "pmod(xxhash64(*), _shares)"), self._levels
        )
        fine_chains = self._tiles.filter("_level = 0").selectExpr("*", _TILE_HASH_EXPR)
        chains = assign_tasks(fine_chains, "explode(sequence(0, _shares - 1))")
        if self._coarse_chains:
            coarse_cells = (
                probes.filter("_level > 0").select("task", *grid.CELL_KEY).distinct()
            )
            chains = chains.unionByName(
                self._tiles.filter("_level > 0").join(coarse_cells, grid.CELL_KEY)
            )
        probes, chains = (
            df.repartitionById(num_tasks, "task") for df in (probes, chains)
        )
        return probes.join(chains.hint("merge"), [*grid.CELL_KEY, "task"])

    def _join_by_cell(self, points: DataFrame) -> DataFrame:
        """Join points to the edge chains in their grid cells."""
        # Coarse cells hold many points each, so prefer a broadcast join to avoid shuffling them.
        coarse_strategy = (
            "broadcast" if self._coarse_chains <= MAX_BROADCAST_EDGE_CHAINS else "merge"
        )
        levels_by_strategy = {"merge": [], coarse_strategy: []}
        for level in self._levels:
            levels_by_strategy[coarse_strategy if level else "merge"].append(level)
        joins = (
            self._in_cells(points, levels).join(
                self._tiles.filter(self._tiles["_level"].isin(levels)).hint(strategy),
                grid.CELL_KEY,
            )
            for strategy, levels in levels_by_strategy.items()
            if levels
        )
        return reduce(DataFrame.union, joins)

    def _with_edges(self, chains: DataFrame) -> DataFrame:
        """Explode the chains near or east of each point into edges, keeping those near its y."""
        coordinates = zip(
            _QUERY_POINT + EDGE.start + EDGE.end,
            ROW_POINT + _get_vertex("i") + _get_vertex("i + 1"),
        )
        # Emit the coordinates from a generator so they are evaluated once, not in every expression.
        fields = ", ".join(
            f"{geometry.assume_not_null(expr)} AS {name}" for name, expr in coordinates
        )
        return (
            chains.filter("x >= _west AND x <= _east AND y >= _south AND y <= _north")
            .selectExpr("*", "explode(sequence(0, size(_xs) - 2)) AS i")
            .filter(f"least(_ys[i], _ys[i + 1]) <= y + {self._reach}")
            .filter(f"greatest(_ys[i], _ys[i + 1]) >= y - {self._reach}")
            .selectExpr("*", f"inline(array(struct({fields})))")
        )

    def _chains_by_cell(self, shapes: DataFrame, cell_size: float) -> DataFrame:
        padding, size_expr = self._reach, self._size
        width, height = (
            f"array_max(_all.{axis}) - array_min(_all.{axis})" for axis in ROW_POINT
        )
        polygon_exprs = {
            "_tag": "xxhash64(shape_id, _part)",
            "_level": grid.level_for_extent(
                f"greatest({width}, {height}) + 2 * {padding}", cell_size
            ),
            "_west": f"array_min(_all.x) - {padding}",
        }
        bbox_exprs = {
            "_east": f"array_max(_xs) + {padding}",
            "_south": f"array_min(_ys) - {padding}",
            "_north": f"array_max(_ys) + {padding}",
        }
        return (
            shapes.selectExpr("*", "posexplode(polygons) AS (_part, _rings)")
            .selectExpr("*", "flatten(_rings) AS _all")
            .select(*self.keys, "_rings", *named_exprs(**polygon_exprs))
            .selectExpr("*", "explode(_rings) AS _ring")
            .selectExpr(
                "*",
                f"explode(sequence(1, size(_ring) - 1, {EDGES_PER_CHAIN})) AS _first",
            )
            .selectExpr("*", f"slice(_ring, _first, {EDGES_PER_CHAIN + 1}) AS _chain")
            .selectExpr(
                *self.keys, *polygon_exprs, "_chain.x AS _xs", "_chain.y AS _ys"
            )
            .select("*", *named_exprs(**bbox_exprs))
            .selectExpr(
                "*", f"{grid.cells_between('_west', '_east', size_expr)} AS _column"
            )
            .selectExpr(
                "*", f"{grid.cells_between('_south', '_north', size_expr)} AS _row"
            )
        )


def _get_vertex(index: str) -> Point:
    return Point(f"_xs[{index}]", f"_ys[{index}]")

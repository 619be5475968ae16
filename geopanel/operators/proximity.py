"""Distance joins between points, between line segments and between whole shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from geopanel.functions import geometry
from geopanel.functions.columns import array_literal, double_literal, named_exprs
from geopanel.functions.geometry import EDGE, ROW_POINT, Point, Segment
from geopanel.operators import grid
from geopanel.operators.shape_index import ShapeIndex
from geopanel.session import materialize, run_concurrently

SITE = Point("site_x", "site_y")
SQUARED_DISTANCE_TO_SITE = geometry.squared_distance(ROW_POINT, SITE)
OTHER_EDGE = Segment(Point("other_x1", "other_y1"), Point("other_x2", "other_y2"))
SQUARED_EDGE_DISTANCE = geometry.squared_distance_between_segments(EDGE, OTHER_EDGE)
SHAPE_PAIR_KEY = ["shape_id", "other_shape_id"]
SEGMENT_CELL_SIZE = 400.0


def as_sites(points: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``columns`` and the coordinates as ``site_x`` and ``site_y``."""
    return points.selectExpr(*columns, "x AS site_x", "y AS site_y").distinct()


def join_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius: float,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join points to sites (see `as_sites`) within ``radius`` that match on the join keys ``on``.

    Only the sites are replicated, each to the roughly four cells that its radius overlaps.
    `SQUARED_DISTANCE_TO_SITE` gives the squared distance of a pair. ``how`` may be inner, left,
    left_semi or left_anti.
    """
    size = double_literal(max(2 * radius, 1))
    padding = grid.reach(radius)
    indexed_points = points.selectExpr(
        "*",
        f"{grid.cell_index('x', size)} AS _column",
        f"{grid.cell_index('y', size)} AS _row",
    )
    for axis, name in zip(SITE, ("_column", "_row")):
        cells = grid.cells_between(f"{axis} - {padding}", f"{axis} + {padding}", size)
        sites = sites.selectExpr("*", f"{cells} AS {name}")
    join_keys = {name: f"_site_{name}" for name in ("_column", "_row", *on)}
    predicates = [
        f"{point_key} = {site_key}" for point_key, site_key in join_keys.items()
    ]
    condition = expr(
        " AND ".join(
            [*predicates, f"{SQUARED_DISTANCE_TO_SITE} <= {double_literal(radius**2)}"]
        )
    )
    return indexed_points.join(
        sites.withColumnsRenamed(join_keys).hint("merge"), condition, how
    ).drop("_column", "_row", *join_keys.values())


def explode_shape_edges(shapes: DataFrame, *keys: str) -> DataFrame:
    """Explode ``polygons`` into one row per edge, with its ``ring_no`` within the shape."""
    rings = shapes.selectExpr(
        *keys, "posexplode(flatten(polygons)) AS (ring_no, _ring)"
    )
    return rings.selectExpr(*keys, "ring_no", f"inline({geometry.ring_edges('_ring')})")


def find_segment_candidates(
    segments: DataFrame,
    other_segments: DataFrame,
    gap: float,
    on: Sequence[str] = (),
    cell_size: float = SEGMENT_CELL_SIZE,
) -> DataFrame:
    """Return one row per pair of segments whose bounding boxes are at most ``gap`` apart.

    Both inputs have ``x1``, ``y1``, ``x2`` and ``y2`` and are read twice. Right-side columns not in
    ``on`` are prefixed with ``other_``, so `SQUARED_EDGE_DISTANCE` gives the exact squared distance.

    A pair is kept only in the cell containing the south-west corner of the boxes' intersection, so
    no deduplication is needed.
    """
    joined = join_segments_on_cells(segments, other_segments, gap, on, cell_size)
    temp_columns = [
        name for name in joined.columns if name.removeprefix("other_").startswith("_")
    ]
    return joined.filter(
        """_west <= other__east AND other__west <= _east
        AND _south <= other__north AND other__south <= _north
        AND (_westmost OR other__westmost) AND (_southmost OR other__southmost)"""
    ).drop(*temp_columns)


def join_segments_on_cells(
    segments: DataFrame,
    other_segments: DataFrame,
    gap: float,
    on: Sequence[str],
    cell_size: float,
) -> DataFrame:
    """Equi-join segments on grid cells to produce the pairs that `find_segment_candidates` filters.

    A pair is joined at the native level of its longer segment, to which the shorter one is promoted.
    Promoted segments match only segments native to that level, never each other, so one very long
    edge costs a single comparison for each segment in its cells.
    """
    padding = grid.reach(gap / 2)
    size = grid.cell_size_at_level("_level", cell_size)
    bbox = {
        "_west": f"least(x1, x2) - {padding}",
        "_east": f"greatest(x1, x2) + {padding}",
        "_south": f"least(y1, y2) - {padding}",
        "_north": f"greatest(y1, y2) + {padding}",
    }
    native_level = grid.level_for_extent(
        "greatest(_east - _west, _north - _south)", cell_size
    )
    endpoints = {
        name: expr(geometry.assume_not_null(name)) for name in EDGE.start + EDGE.end
    }
    sides = [
        side.withColumns(endpoints)
        .select("*", *named_exprs(**bbox))
        .selectExpr("*", f"{native_level} AS _own")
        for side in (segments, other_segments)
    ]
    distinct_sides = sides[:1] if other_segments is segments else sides
    levels = grid.collect_distinct_levels(*distinct_sides, column="_own")
    left, right = (
        side.selectExpr("*", f"explode({array_literal(levels)}) AS _level")
        .filter("_level >= _own")
        .selectExpr("*", f"{grid.cells_between('_west', '_east', size)} AS _column")
        .selectExpr("*", f"{grid.cells_between('_south', '_north', size)} AS _row")
        .selectExpr(
            "*",
            f"_column = {grid.cell_index('_west', size)} AS _westmost",
            f"_row = {grid.cell_index('_south', size)} AS _southmost",
        )
        for side in sides
    )
    # Promoted left rows join on _meeting = 1, which the right side emits only for native rows.
    left = left.selectExpr("*", "int(_level > _own) AS _meeting")
    matches_promoted = f"int(_level = _own AND _level > {levels[0]})"
    right = right.selectExpr(
        "*", f"explode(sequence(0, {matches_promoted})) AS _meeting"
    )
    join_keys = [*on, *grid.CELL_KEY, "_meeting"]
    right = right.toDF(
        *(name if name in join_keys else f"other_{name}" for name in right.columns)
    )
    return left.join(right.hint("merge"), join_keys)


def find_shapes_near_segments(
    segments: DataFrame, shapes: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Pair each segment's non-coordinate columns with the ``keys`` of shapes within ``radius``.

    The result is deduplicated. See `ShapeIndex` for the schema of ``shapes``. A segment deep inside
    a shape is far from its boundary, so it is matched by its start point instead.
    """
    spark = segments.sparkSession
    attribute_columns = [
        name for name in segments.columns if name not in EDGE.start + EDGE.end
    ]
    segments_df, shapes_df = run_concurrently(
        spark, lambda: materialize(segments), lambda: materialize(shapes)
    )
    candidates, index = run_concurrently(
        spark,
        lambda: find_segment_candidates(
            segments_df, explode_shape_edges(shapes_df, *keys), radius
        ),
        lambda: ShapeIndex(shapes_df, keys, radius=0),
    )
    near_boundary = candidates.filter(
        f"{SQUARED_EDGE_DISTANCE} <= {double_literal(radius**2)}"
    ).select(*attribute_columns, *(f"other_{key}" for key in keys))
    contained = index.near(
        segments_df.selectExpr(*attribute_columns, "x1 AS x", "y1 AS y")
    ).select(*attribute_columns, *keys)
    return contained.union(near_boundary).distinct()


def compute_shape_distances(shapes: DataFrame, max_gap: float) -> DataFrame:
    """Return ``shape_id``, a higher ``other_shape_id`` and ``gap`` for pairs within ``max_gap``.

    See `ShapeIndex` for the schema of ``shapes``, which is read several times. Shapes with disjoint
    boundaries can still overlap, but only if one contains an entire ring of the other, so testing
    one vertex per ring is sufficient.
    """
    edges = explode_shape_edges(shapes, "shape_id").drop("ring_no")
    candidates, index = run_concurrently(
        shapes.sparkSession,
        lambda: find_segment_candidates(edges, edges, max_gap),
        lambda: ShapeIndex(shapes, ["shape_id"], radius=0),
    )
    edge_distances = candidates.filter("shape_id < other_shape_id").selectExpr(
        *SHAPE_PAIR_KEY, f"{SQUARED_EDGE_DISTANCE} AS squared_distance"
    )
    first_vertices = shapes.selectExpr(
        "shape_id AS other_shape_id",
        "inline(transform(flatten(polygons), ring -> ring[0]))",
    )
    contained = (
        index.near(first_vertices)
        .filter("shape_id != other_shape_id")
        .selectExpr(
            "least(shape_id, other_shape_id)",
            "greatest(shape_id, other_shape_id)",
            "0D",
        )
    )
    return (
        edge_distances.union(contained)
        .groupBy(*SHAPE_PAIR_KEY)
        .agg(*named_exprs(squared_distance="min(squared_distance)"))
        .filter(f"squared_distance <= {double_literal(max_gap**2)}")
        .selectExpr(*SHAPE_PAIR_KEY, "sqrt(squared_distance) AS gap")
    )

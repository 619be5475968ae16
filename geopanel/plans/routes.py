"""Street network routing: the route of each held segment and the detour around it.

Lengths are summed as integer hundredths of a foot so that ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions import geometry
from geopanel.functions.columns import named_exprs
from geopanel.operators import grid
from geopanel.operators.keyed import skew_join
from geopanel.operators.paths import shortest_paths
from geopanel.operators.proximity import find_shapes_near_segments
from geopanel.plans.blocks import BLOCK
from geopanel.plans.permits import shooting_days
from geopanel.session import materialize
from geopanel.study import Study

ENDPOINT_KEYS = ["node_low", "node_high"]
STRETCH_KEYS = ["main_street", *ENDPOINT_KEYS]

_UNITS_PER_FOOT = 100
# Initial search distance limits, in feet. A route stays on one street, so its search space is small.
_FIRST_ROUTE_LIMIT = 500_000
_FIRST_DETOUR_LIMIT = 6_000
_TILE_SIZES = ("50000D", "5000D")


def filter_valid_edges(street_edges: DataFrame) -> DataFrame:
    """Keep edges with both nodes and a line of two or more finite points, and add their ``length``."""
    is_finite = "abs(at.x) < double('infinity') AND abs(at.y) < double('infinity')"
    length_ft = f"""aggregate({geometry.ring_edges("line")}, 0D,
        (total, piece) -> total + hypot(piece.x2 - piece.x1, piece.y2 - piece.y1))"""
    tiles = ", ".join(
        grid.cell_index(f"line[0].{axis}", size)
        for size in _TILE_SIZES
        for axis in "xy"
    )
    return street_edges.filter(
        "from_node IS NOT NULL AND to_node IS NOT NULL"
        f" AND size(line) >= 2 AND forall(line, at -> {is_finite})"
    ).select(
        "edge_id",
        "line",
        *named_exprs(
            a="from_node",
            b="to_node",
            shortstreet="trim(stname)",
            place=f"array({tiles})",
        ),
        *named_exprs(length=f"floor({length_ft} * {_UNITS_PER_FOOT} + 0.5D)"),
    )


def get_held_stretches(located_segments: DataFrame) -> DataFrame:
    """Return located segments with their `STRETCH_KEYS` and endpoints, ordered by node ID."""
    endpoints = ("from_node", "from_x", "from_y"), ("to_node", "to_x", "to_y")
    structs = ", ".join(
        f"struct({node} AS node, {x} AS x, {y} AS y)" for node, x, y in endpoints
    )
    return located_segments.select(
        "*", *named_exprs(low=f"least({structs})", high=f"greatest({structs})")
    ).select(
        *(
            "row_id",
            "segment_no",
            "start_time",
            "end_time",
            "from_node",
            "to_node",
            "main_street",
        ),
        *named_exprs(node_low="low.node", node_high="high.node"),
        *named_exprs(x1="low.x", y1="low.y", x2="high.x", y2="high.y"),
    )


def find_street_routes(
    held_segments: DataFrame, edges: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the shortest ``path`` and ``length`` of each stretch routable along its own street."""
    stretches = held_segments.select(*STRETCH_KEYS).distinct()
    held_names = names.join(
        held_segments.selectExpr("main_street AS full_stname").distinct(), "full_stname"
    )
    street_graphs = skew_join(edges, held_names, ["shortstreet"]).selectExpr(
        "*", "full_stname AS graph", "cast(array() AS array<bigint>) AS closed"
    )
    path_queries = stretches.filter("node_low != node_high").select(
        *named_exprs(
            graph="main_street", source="node_low", target="node_high", scenario="0L"
        )
    )
    paths = shortest_paths(
        street_graphs, path_queries, _FIRST_ROUTE_LIMIT * _UNITS_PER_FOOT
    ).drop("scenario")
    zero_length_paths = stretches.filter("node_low = node_high").selectExpr(
        "*", "0L", "array()"
    )
    return paths.union(zero_length_paths).toDF(*STRETCH_KEYS, "length", "path")


def join_segment_routes(held_segments: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each distinct segment to its route's ``edges`` and ``length_ft``, null if it has no route."""
    segment_cols = ["row_id", "segment_no", "from_node", "to_node"]
    return skew_join(
        held_segments.select(*segment_cols, *STRETCH_KEYS).distinct(),
        routes,
        STRETCH_KEYS,
        "left",
    ).select(
        *segment_cols,
        *named_exprs(
            edges="array_join(path, '|')", length_ft=f"length / {_UNITS_PER_FOOT}"
        ),
    )


def compute_path_exposure(
    held_segments: DataFrame,
    routes: DataFrame,
    edges: DataFrame,
    shapes: DataFrame,
    study: Study,
) -> DataFrame:
    """Count nearby routes per block and day, and the subset whose straight line is also nearby.

    Geometry is tested once per edge and once per straight line, however often they are held.
    """
    route_edges = routes.selectExpr(*STRETCH_KEYS, "explode(path) AS edge_id")
    edge_lines = edges.join(
        route_edges.select("edge_id").distinct(), "edge_id"
    ).selectExpr("edge_id", f"inline({geometry.ring_edges('line')})")
    straight_lines = (
        held_segments.select(*ENDPOINT_KEYS, "x1", "y1", "x2", "y2")
        .distinct()
        .join(routes, ENDPOINT_KEYS, "left_semi")
    )
    lines = edge_lines.unionByName(straight_lines, allowMissingColumns=True)
    matches = materialize(find_shapes_near_segments(lines, shapes, BLOCK, study.radius))

    edge_matches = matches.filter("edge_id IS NOT NULL").select("edge_id", *BLOCK)
    line_matches = matches.filter("edge_id IS NULL").selectExpr(
        *ENDPOINT_KEYS, *BLOCK, "true AS straight"
    )
    exposed_blocks = (
        route_edges.join(edge_matches, "edge_id")
        .select(*STRETCH_KEYS, *BLOCK)
        .union(
            routes.filter("node_low = node_high")
            .join(line_matches, ENDPOINT_KEYS)
            .select(*STRETCH_KEYS, *BLOCK)
        )
        .distinct()
        .join(line_matches, [*ENDPOINT_KEYS, *BLOCK], "left")
    )
    daily_counts = (
        shooting_days(held_segments, study).groupBy(*STRETCH_KEYS, "date").count()
    )
    return (
        daily_counts.join(exposed_blocks, STRETCH_KEYS)
        .groupBy(*BLOCK, "date")
        .agg(
            *named_exprs(
                segments="sum(count)", by_straight_line="sum(if(straight, count, 0))"
            )
        )
    )


def compute_detours(
    held_segments: DataFrame, routes: DataFrame, edges: DataFrame, study: Study
) -> DataFrame:
    """Compute the shortest distance with and without closures for each day and held node pair.

    All edges of the routes held on a day are closed; ``detour_ft`` is null if no path remains.
    """
    stretch_days = shooting_days(
        held_segments.filter("node_low != node_high"), study
    ).select(*STRETCH_KEYS, "date")
    closures = materialize(
        stretch_days.distinct()
        .join(routes, STRETCH_KEYS)
        .selectExpr(
            *ENDPOINT_KEYS, "date", "path", "bigint(unix_date(date)) AS scenario"
        )
    )
    closed_edges = (
        closures.selectExpr("explode(path) AS edge_id", "scenario")
        .groupBy("edge_id")
        .agg(*named_exprs(days="collect_set(scenario)"))
    )
    network = edges.join(closed_edges, "edge_id", "left").selectExpr(
        "*", "'' AS graph", "coalesce(days, array()) AS closed"
    )
    # This sentinel matches no date, so its scenario has no closed edges.
    baseline_scenario = 2**32
    path_queries = closures.select(
        *named_exprs(graph="''", source="node_low", target="node_high"),
        *named_exprs(scenario=f"explode(array(scenario, {baseline_scenario}))"),
    ).distinct()
    paths = shortest_paths(
        network, path_queries, _FIRST_DETOUR_LIMIT * _UNITS_PER_FOOT, with_paths=False
    )
    distances = paths.selectExpr(
        "source", "target", "scenario", f"length / {_UNITS_PER_FOOT}"
    )
    baseline = (
        distances.filter(f"scenario = {baseline_scenario}")
        .drop("scenario")
        .toDF(*ENDPOINT_KEYS, "open_ft")
    )
    return (
        closures.drop("path")
        .distinct()
        .join(baseline, ENDPOINT_KEYS)
        .join(
            distances.toDF(*ENDPOINT_KEYS, "scenario", "detour_ft"),
            [*ENDPOINT_KEYS, "scenario"],
            "left",
        )
        .select("date", *ENDPOINT_KEYS, "open_ft", "detour_ft")
    )

"""Shortest paths between many pairs of nodes in graphs of any size.

Most trips are short. Trips with nearby sources are batched, and each batch's task receives the
surrounding subgraph and runs a bidirectional search until the frontiers meet or one is exhausted.

For trips that leave that subgraph, the nodes are partitioned into regions of bounded size. In each
superstep a task runs Dijkstra's algorithm within one region and forwards each search to the regions
it reaches, so the number of supersteps depends on boundary crossings rather than edges (Tian et
al., "From think like a vertex to think like a graph", VLDB 2013).

These trips are also searched from both ends, up to a distance limit that grows once everything
within it has been explored, and finish as soon as either direction does. A disconnected node
therefore requires searching only its own small component, not the whole graph.
"""

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import skew_join
from geopanel.operators.running import partition_by_range
from geopanel.session import fan_out, materialize, run_concurrently

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRIP_KEY = ["graph", "source", "target", "scenario"]
NODES_PER_REGION = 50_000
SEARCHES_PER_TASK = 5_000
TRIPS_PER_BATCH = 20_000

# A cell is a range of nearby nodes. A batch gets its source cells plus a few rings of neighbours.
_CELLS_PER_REGION = 200
_CELLS_PER_BATCH = 600
_RINGS = 2
_BATCH_KEY = ["region", "bucket"]
_UNLIMITED = 2**62
# Ties between a node's labels are broken by the lowest state. Only finished labels are inactive.
_UNFINISHED, _FINISHED, _OFFERED = range(3)
_LABEL_SCHEMA = pa.schema(
    {
        "graph": pa.string(),
        **dict.fromkeys(TRIP_KEY[1:], pa.int64()),
        "backward": pa.bool_(),
        **dict.fromkeys(["node", "length", "hops"], pa.int64()),
        "path": pa.list_(pa.int64()),
        "state": pa.int32(),
        "region": pa.int32(),
        "reach": pa.int64(),
    }
)
_PATH_SCHEMA = pa.schema(
    [_LABEL_SCHEMA.field(name) for name in (*TRIP_KEY, "length", "path")]
)


def shortest_paths(
    edges: DataFrame,
    trips: DataFrame,
    initial_limit: int,
    with_paths: bool = True,
    nodes_per_region: int = NODES_PER_REGION,
) -> DataFrame:
    """Return each reachable trip with its shortest ``path`` and that path's ``length``.

    Paths list edge ids from the source. Ties are broken by fewest edges, then lexicographically
    by edge id.

    Args:
        edges: Undirected edges with a ``graph`` name, an ``edge_id``, the nodes ``a`` and ``b``, a
            non-negative integer ``length``, the scenarios in which they are ``closed``, and a
            spatial sort key ``place``, which affects performance only.
        trips: Distinct `TRIP_KEY` rows, each between two different nodes.
        initial_limit: Initial distance limit across regions; should exceed most path lengths.
        with_paths: If false, only lengths are computed and every path is empty.
    """
    both_directions = "stack(2, a, b, b, a) AS (node, next)"
    arcs = materialize(
        edges.selectExpr(
            "graph", both_directions, "edge_id", "length", "closed", "place"
        )
    )
    nodes = materialize(
        arcs.groupBy("graph", "node").agg(*named_exprs(place="min(place)"))
    )
    num_regions = max(math.ceil(nodes.count() / nodes_per_region), 1)
    nodes_per_cell = math.ceil(nodes_per_region / _CELLS_PER_REGION)
    location_exprs = named_exprs(
        region="spark_partition_id()",
        cell=f"monotonically_increasing_id() div {nodes_per_cell}",
    )
    node_locations = materialize(
        nodes.repartitionByRange(num_regions, "graph", "place", "node")
        .sortWithinPartitions("graph", "place", "node")
        .select("graph", "node", *location_exprs)
    )

    def locate_node(
        rows: DataFrame, node_col: str, region_col: str, cell_col: str
    ) -> DataFrame:
        return skew_join(
            rows,
            node_locations.toDF("graph", node_col, region_col, cell_col),
            ["graph", node_col],
        )

    def locate_endpoints(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return materialize(
            locate_node(
                locate_node(rows, start_col, "region", "cell"),
                end_col,
                "beyond",
                "ahead",
            )
        )

    located_arcs, located_trips = run_concurrently(
        edges.sparkSession,
        lambda: locate_endpoints(arcs.drop("place"), "node", "next"),
        lambda: locate_endpoints(trips.select(*TRIP_KEY), "source", "target"),
    )
    local_paths = materialize(_search_locally(located_trips, located_arcs, with_paths))
    resolved = local_paths.where("length IS NOT NULL")
    unresolved = local_paths.where("length IS NULL")
    if unresolved.isEmpty():
        return resolved
    starts = unresolved.selectExpr(
        *TRIP_KEY, "stack(2, false, source, true, target) AS (backward, node)"
    )
    starts = locate_node(starts, "node", "region", "cell").drop("cell")
    region_arcs = located_arcs.drop("cell", "ahead")
    return resolved.union(
        _search_across_regions(starts, region_arcs, initial_limit, with_paths)
    )


def _search_locally(trips: DataFrame, arcs: DataFrame, with_paths: bool) -> DataFrame:
    """Search each batch within its local subgraph. Unresolved trips have a null length."""
    buckets = max(math.ceil(trips.count() / TRIPS_PER_BATCH), 1)
    batches, adjacent_cells = run_concurrently(
        trips.sparkSession,
        lambda: partition_by_range(
            trips.select(*TRIP_KEY, "region", "cell"),
            "cell",
            *TRIP_KEY,
            buckets=buckets,
        ),
        lambda: materialize(
            arcs.where("cell != ahead").select("cell", "ahead").distinct()
        ),
    )
    cells = ring = (
        batches.select(*_BATCH_KEY, "cell").distinct().withColumn("ring", lit(0))
    )
    for _ in range(_RINGS):
        next_ring_exprs = named_exprs(cell="ahead", ring="ring + 1")
        ring = (
            ring.join(adjacent_cells, "cell")
            .select(*_BATCH_KEY, *next_ring_exprs)
            .distinct()
        )
        cells = cells.union(ring)
    rank_window = f"OVER (PARTITION BY {', '.join(_BATCH_KEY)} ORDER BY ring, cell)"
    batch_cells = (
        cells.groupBy(*_BATCH_KEY, "cell")
        .agg(*named_exprs(ring="min(ring)"))
        .selectExpr("*", f"row_number() {rank_window} AS rank")
        .where(f"rank <= {_CELLS_PER_BATCH}")
    )
    batch_arcs = arcs.drop("region", "beyond", "ahead").join(
        batch_cells.select(*_BATCH_KEY, "cell"), "cell"
    )
    grouped_trips, grouped_arcs = (
        fan_out(
            df.select(*_realias_columns(df)), *_BATCH_KEY, min_tasks=2 * buckets
        ).groupBy(*_BATCH_KEY)
        for df in (batches.drop("cell"), batch_arcs.drop("cell"))
    )
    return grouped_trips.cogroup(grouped_arcs).applyInArrow(
        lambda batch, subgraph: _search_batch(batch, subgraph, with_paths),
        from_arrow_schema(_PATH_SCHEMA),
    )


def _search_across_regions(
    starts: DataFrame, arcs: DataFrame, initial_limit: int, with_paths: bool
) -> DataFrame:
    """Search across regions from both ends of each trip, iterating until every trip is done."""
    label_exprs = named_exprs(
        length="0L", hops="0L", path="cast(array() AS array<bigint>)", state=_OFFERED
    )
    limit_exprs = named_exprs(reach=f"{max(initial_limit, 1)}L", bound=_UNLIMITED)
    labels = materialize(starts.select("*", *label_exprs, *limit_exprs))
    results = None
    while True:
        updates = _step(labels.where(f"state != {_FINISHED}"), arcs, with_paths)
        labels = materialize(_merge_labels(labels, updates))
        completed = labels.where("done AND arrived").select(
            *TRIP_KEY, "length", "hops", "path"
        )
        results = completed if results is None else results.union(completed)
        labels = labels.where("NOT done")
        if labels.isEmpty():
            best = results.groupBy(*TRIP_KEY).agg(
                *named_exprs(best="min(struct(length, hops, path))")
            )
            return best.select(*TRIP_KEY, "best.length", "best.path")


def _realias_columns(rows: DataFrame) -> list[Column]:
    """Re-alias every column to disambiguate two DataFrames that share the same lineage."""
    return named_exprs(**{name: name for name in rows.columns})


def _step(waiting: DataFrame, arcs: DataFrame, with_paths: bool) -> DataFrame:
    """Run one superstep from the active labels. Hot regions are replicated, salted by ``lane``."""
    salt_counts = waiting.groupBy("region").agg(
        *named_exprs(lanes=f"ceil(count(*) / {SEARCHES_PER_TASK})")
    )
    inputs_with_salt = (
        (waiting, f"pmod(xxhash64({', '.join(TRIP_KEY)}), lanes)"),
        (arcs, "explode(sequence(0L, lanes - 1))"),
    )
    grouped_labels, grouped_arcs = (
        skew_join(df, salt_counts, ["region"])
        .select(*_realias_columns(df), *named_exprs(lane=salt_expr))
        .transform(fan_out, "region", "lane")
        .groupBy("region", "lane")
        for df, salt_expr in inputs_with_salt
    )
    return grouped_labels.cogroup(grouped_arcs).applyInArrow(
        lambda labels, region_arcs: _search_region(labels, region_arcs, with_paths),
        from_arrow_schema(_LABEL_SCHEMA),
    )


def _merge_labels(labels: DataFrame, updates: DataFrame) -> DataFrame:
    """Keep the best label per search and node, and add its trip's ``bound`` and ``done`` flag.

    A trip's ``reach`` grows only when none of its labels is in the `_OFFERED` state. If it grew at
    every boundary crossing, a short trip along a boundary would explore entire regions.
    """
    key_columns = _LABEL_SCHEMA.names[:6]
    value_columns = _LABEL_SCHEMA.names[6:]
    trip_window = f"OVER (PARTITION BY {', '.join(TRIP_KEY)})"
    active_exprs = (
        f"any(state != {_FINISHED} AND backward = {backward}) {trip_window}"
        for backward in ("true", "false")
    )
    growth_factor = f"if(any(state = {_OFFERED}) {trip_window}, 1, 8)"
    next_limit = f"coalesce(try_multiply(max(reach) {trip_window}, {growth_factor}), {_UNLIMITED})"
    return (
        labels.withColumn("state", lit(_FINISHED))
        .select(*key_columns, *value_columns)
        .union(updates)
        .repartition(*TRIP_KEY)
        .groupBy(*key_columns)
        .agg(F.min(struct(*value_columns)).alias("best"))
        .selectExpr(
            *key_columns, "best.*", "node = if(backward, source, target) AS arrived"
        )
        .selectExpr(
            "*", f"min(if(arrived, length, {_UNLIMITED})) {trip_window} AS bound"
        )
        .withColumn("state", expr(f"if(arrived OR length > bound, {_FINISHED}, state)"))
        .withColumns(
            {
                "done": expr(f"NOT ({' AND '.join(active_exprs)})"),
                "reach": expr(next_limit),
            }
        )
    )


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    def to_list(column: pa.ChunkedArray) -> list:
        return (
            column.to_pylist()
            if pa.types.is_nested(column.type)
            else column.to_numpy().tolist()
        )

    return zip(*(to_list(table[name]) for name in columns))


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table(list(map(list, zip(*rows))), schema=schema)
        if rows
        else schema.empty_table()
    )


def _build_adjacency_lists(
    arcs: pa.Table, *columns: str
) -> Mapping[str, Mapping[int, list[tuple]]]:
    """Return the given columns of each node's outgoing arcs, keyed by graph and then by node."""
    adjacency = defaultdict(lambda: defaultdict(list))
    for (graph, node), arc in zip(
        _iter_rows(arcs, "graph", "node"), _iter_rows(arcs, *columns)
    ):
        adjacency[graph][node].append(arc)
    return adjacency


def _search_batch(trips: pa.Table, arcs: pa.Table, with_paths: bool) -> pa.Table:
    """Run `_bidirectional_search` for each trip, dropping trips proven to have no path."""
    adjacency = _build_adjacency_lists(arcs, "next", "edge_id", "length", "closed")
    results = []
    for graph, *trip in _iter_rows(trips, *TRIP_KEY):
        if result := _bidirectional_search(adjacency[graph], *trip, with_paths):
            results.append((graph, *trip, *result))
    return _to_arrow_table(results, _PATH_SCHEMA)


def _bidirectional_search(
    adjacency: Mapping[int, list[tuple]],
    source: int,
    target: int,
    scenario: int,
    with_paths: bool,
) -> tuple | None:
    """Find a trip's length and path with bidirectional Dijkstra.

    Returns ``None`` if there is no path, or ``(None, None)`` if the search leaves the subgraph.

    The two directions alternate. Once their next labels sum to more than the best length, every
    equally short path has an edge between the settled sets and has been compared, so tie-breaking
    is exact.
    """
    heap = [(0, 0, (), source)]
    opposite_heap = [(0, 0, (), target)]
    settled = {}
    opposite_settled = {}
    backward = False
    best = (_UNLIMITED, 0, ())
    while heap and opposite_heap and heap[0][0] + opposite_heap[0][0] <= best[0]:
        label = length, hops, path, node = heapq.heappop(heap)
        if node in settled:
            continue
        if node not in adjacency:
            return None, None
        settled[node] = label
        for next_node, edge_id, weight, closed in adjacency[node]:
            if next_node not in settled and scenario not in closed:
                next_path = (
                    ((edge_id, *path) if backward else (*path, edge_id))
                    if with_paths
                    else ()
                )
                heapq.heappush(heap, (length + weight, hops + 1, next_path, next_node))
                if next_node in opposite_settled:
                    opposite_length, opposite_hops, opposite_path, _ = opposite_settled[
                        next_node
                    ]
                    full_path = (
                        opposite_path + next_path
                        if backward
                        else next_path + opposite_path
                    )
                    best = min(
                        best,
                        (
                            length + weight + opposite_length,
                            hops + 1 + opposite_hops,
                            full_path,
                        ),
                    )
        heap, opposite_heap, backward = opposite_heap, heap, not backward
        settled, opposite_settled = opposite_settled, settled
    return (best[0], best[2]) if best[0] < _UNLIMITED else None


def _search_region(labels: pa.Table, arcs: pa.Table, with_paths: bool) -> pa.Table:
    """Emit a label per goal or out-of-region node reached; requeue searches that hit the limit."""
    adjacency = _build_adjacency_lists(
        arcs, "next", "beyond", "edge_id", "length", "closed"
    )
    searches = defaultdict(list)
    columns = (
        *TRIP_KEY,
        "backward",
        "reach",
        "region",
        "bound",
        "length",
        "hops",
        "path",
        "node",
    )
    for *search_key, length, hops, path, node in _iter_rows(labels, *columns):
        searches[tuple(search_key)].append(
            (length, hops, tuple(path), node, search_key[-2])
        )

    updates = []
    for search_key, starts in searches.items():
        graph, source, target, scenario, backward, limit, region, bound = search_key
        goal, settled, heap, emitted = (
            source if backward else target,
            set(),
            sorted(starts),
            [],
        )
        while heap and heap[0][0] <= bound:
            label = length, hops, path, node, node_region = heapq.heappop(heap)
            if node in settled:
                continue
            settled.add(node)
            if node == goal or node_region != region:
                emitted.append((label, _OFFERED))
                if node == goal:
                    break
            elif length > limit:
                emitted += [(start, _UNFINISHED) for start in starts]
                break
            else:
                for next_node, next_region, edge_id, weight, closed in adjacency[graph][
                    node
                ]:
                    if next_node not in settled and scenario not in closed:
                        next_path = (
                            ((edge_id, *path) if backward else (*path, edge_id))
                            if with_paths
                            else ()
                        )
                        heapq.heappush(
                            heap,
                            (
                                length + weight,
                                hops + 1,
                                next_path,
                                next_node,
                                next_region,
                            ),
                        )
        updates += [
            (*search_key[:5], node, length, hops, path, state, node_region, limit)
            for (length, hops, path, node, node_region), state in emitted
        ]
    return _to_arrow_table(updates, _LABEL_SCHEMA)

"""Test shortest paths, routes and detours against a reference Dijkstra search of the full graph."""

import heapq
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from geopanel.operators import paths
from geopanel.operators.paths import shortest_paths
from geopanel.plans import blocks
from geopanel.plans.city import City
from geopanel.queries import shoots
from tests.support import assert_same_rows, create_df, to_sorted_tuples

EDGE_SCHEMA = "graph string, edge_id long, a long, b long, length long, closed array<long>, place long"
TRIP_SCHEMA = "graph string, source long, target long, scenario long"


def network(edges):
    adjacency = defaultdict(list)
    for edge_id, a, b, length in edges:
        adjacency[a].append((b, edge_id, length))
        adjacency[b].append((a, edge_id, length))
    return adjacency


def reference_shortest_path(adjacency, source, target, closed_edges=()):
    heap, visited = [(0, 0, [], source)], set()
    while heap:
        length, hops, path, node = heapq.heappop(heap)
        if node == target:
            return length, path
        if node not in visited:
            visited.add(node)
            for neighbour, edge_id, edge_length in adjacency[node]:
                if edge_id not in closed_edges:
                    heapq.heappush(
                        heap,
                        (length + edge_length, hops + 1, [*path, edge_id], neighbour),
                    )
    return None


@pytest.mark.parametrize("nodes_per_region", [25, 1000])
def test_handles_ties_unreachable_targets_and_closures_across_regions(
    spark, nodes_per_region
):
    rng = random.Random(1)
    pairs = [
        (n, n + step) for n in range(90) for step in (1, 1, 10) if rng.random() < 0.55
    ]
    edge_ids = rng.sample(range(-500, 500), len(pairs))
    edges = [
        (edge_id, *pair, rng.randrange(3)) for edge_id, pair in zip(edge_ids, pairs)
    ]
    closed_edges = {0: (), 1: set(rng.sample(edge_ids, 30))}
    trips = {("g", *rng.sample(range(105), 2), rng.randrange(2)) for _ in range(300)}

    rows = [("g", *edge, [1] * (edge[0] in closed_edges[1]), edge[1]) for edge in edges]
    rows += [("other", 999, 0, 99, 0, [], 0)]
    result_df = shortest_paths(
        create_df(spark, rows, EDGE_SCHEMA),
        create_df(spark, trips, TRIP_SCHEMA),
        1,
        nodes_per_region=nodes_per_region,
    )
    expected_routes = {
        trip: reference_shortest_path(network(edges), *trip[1:3], closed_edges[trip[3]])
        for trip in trips
    }
    assert 30 < sum(route is None for route in expected_routes.values()) < 200
    assert_same_rows(
        result_df, [(*trip, *route) for trip, route in expected_routes.items() if route]
    )


@pytest.fixture
def handed_on(monkeypatch):
    """Record the path lengths of the frontier labels that seed full-region searches."""
    lengths, original_step = [], paths._step

    def record_step(frontier_df, *args):
        lengths.extend(row.length for row in frontier_df.collect())
        return original_step(frontier_df, *args)

    monkeypatch.setattr(paths, "_step", record_step)
    return lengths


def test_short_trips_skip_full_region_search_even_at_boundaries(spark, handed_on):
    rng = random.Random(2)
    pairs = [(n, n + step) for n in range(6000) for step in (1, 1, 2)]
    edge_ids = rng.sample(range(len(pairs)), len(pairs))
    edges = [
        (edge_id, *pair, rng.choice((0, *[1, 2] * 4)))
        for edge_id, pair in zip(edge_ids, pairs)
    ]
    closed_edges = {
        0: (),
        1: {edge_id for edge_id, a, b, _ in edges if 0 in (a % 500, b % 500)},
    }
    trips = [("g", n, n + rng.randint(1, 4), rng.randrange(2)) for n in range(5990)]

    rows = [("g", *edge, [1] * (edge[0] in closed_edges[1]), edge[1]) for edge in edges]
    result_df = shortest_paths(
        create_df(spark, rows, EDGE_SCHEMA),
        create_df(spark, trips, TRIP_SCHEMA),
        10,
        nodes_per_region=5000,
    )
    adjacency = network(edges)
    expected_routes = {
        trip: reference_shortest_path(adjacency, *trip[1:3], closed_edges[trip[3]])
        for trip in trips
    }
    assert None in expected_routes.values()
    assert_same_rows(
        result_df, [(*trip, *route) for trip, route in expected_routes.items() if route]
    )
    assert not handed_on


def test_crossing_region_boundaries_does_not_expand_search_radius(spark, handed_on):
    main_road = [("g", n, n, n + 1, 1, [], n) for n in range(11)]
    side_road = [("g", n, n, n + 1, 10, [], n) for n in range(-20, 0)]
    trips_df = create_df(spark, [("g", 0, 11, 0)], TRIP_SCHEMA)
    result_df = shortest_paths(
        create_df(spark, main_road + side_road, EDGE_SCHEMA),
        trips_df,
        12,
        nodes_per_region=3,
    )
    assert to_sorted_tuples(result_df) == [("g", 0, 11, 0, 11, list(range(11)))]
    assert max(handed_on) <= 20


class ReferenceRouter:
    """Compute the expected routes for a sample city sequentially on the driver."""

    def __init__(self, spark, folder):
        self.city = city = City(spark, folder)
        self.lines = {}
        edges = []
        edges_by_street = defaultdict(list)
        name_pairs = to_sorted_tuples(city.name_map)
        for edge_id, a, b, name, line in city.tables.read("street_edges").collect():
            points = np.array([point or (None, None) for point in line or []], float)
            if None not in (a, b) and len(points) >= 2 and np.isfinite(points).all():
                self.lines[edge_id] = points
                edges.append(
                    (
                        edge_id,
                        a,
                        b,
                        round(100 * sum(math.dist(*p) for p in pairwise(points))),
                    )
                )
                trimmed_name = name and name.strip(" ")
                for full_name in {
                    full_name
                    for short_name, full_name in name_pairs
                    if short_name == trimmed_name
                }:
                    edges_by_street[full_name].append(edges[-1])
        self.network = network(edges)
        self.routes = [
            (
                row,
                reference_shortest_path(
                    network(edges_by_street[row.main_street]),
                    *sorted([row.from_node, row.to_node])
                ),
            )
            for row in city.located.collect()
        ]

    def held(self):
        for row, route in self.routes:
            if route:
                days = np.arange(
                    np.datetime64(row.start_time, "D"),
                    np.datetime64(row.end_time, "D") + 1,
                )
                yield row, route[1], days.tolist()


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def streets(request, spark, folder_of):
    return ReferenceRouter(spark, folder_of(request.param))


def test_routes_match_reference(spark, streets):
    expected = {
        (row.row_id, row.segment_no, row.from_node, row.to_node)
        + (("|".join(map(str, route[1])), route[0] / 100) if route else (None, None))
        for row, route in streets.routes
    }
    assert_same_rows(
        shoots.segment_street_routes(spark, streets.city.tables.folder), expected
    )


def test_detours_match_reference(spark, streets):
    closed_edges_by_day = defaultdict(set)
    trips = set()
    for row, path, days in streets.held():
        for day in days if path else ():
            closed_edges_by_day[day].update(path)
            trips.add((day, *sorted([row.from_node, row.to_node])))
    expected = []
    for day, *endpoints in trips:
        routes = (
            reference_shortest_path(streets.network, *endpoints, closed)
            for closed in ((), closed_edges_by_day[day])
        )
        expected.append(
            (day, *endpoints, *(route and route[0] / 100 for route in routes))
        )
    assert {row[-1] is None for row in expected} == {True, False}
    assert_same_rows(
        shoots.filming_detours(spark, streets.city.tables.folder), expected
    )


def test_path_exposure_matches_reference(spark, streets):
    shapes = blocks.get_distinct_shapes(streets.city.tax_map).collect()
    polygons = [
        ((shape.boro, shape.block), rings)
        for shape in shapes
        for rings in shape.polygons
    ]
    polygon_edges = [
        (polygon_id, complex(*start), complex(*end))
        for polygon_id, (_, rings) in enumerate(polygons)
        for ring in rings
        for start, end in pairwise(ring)
    ]
    polygon_ids, c, d = map(np.array, zip(*polygon_edges))

    def orientation(a, b, point):
        return np.sign((np.conj(b - a) * (point - a)).imag)

    def segment_distance(point, a, b):
        projection = (np.conj(b - a) * (point - a)).real / np.maximum(
            abs(b - a) ** 2, 1e-30
        )
        return abs(a + np.clip(projection, 0, 1) * (b - a) - point)

    def find_nearby_blocks(*lines):
        nearby_ids = set()
        for a, b in (
            pair for line in lines for pair in pairwise(np.array(line) @ [1, 1j])
        ):
            within_radius = (
                np.min(
                    [
                        segment_distance(a, c, d),
                        segment_distance(b, c, d),
                        segment_distance(c, a, b),
                        segment_distance(d, a, b),
                    ],
                    0,
                )
                <= 200 + 1e-9
            )
            intersects = (orientation(a, b, c) * orientation(a, b, d) < 0) & (
                orientation(c, d, a) * orientation(c, d, b) < 0
            )
            crosses_ray = ((c.imag > a.imag) != (d.imag > a.imag)) & (
                (orientation(c, d, a) > 0) == (d.imag > c.imag)
            )
            nearby_ids.update(
                polygon_ids[within_radius | intersects],
                np.flatnonzero(np.bincount(polygon_ids[crosses_ray]) % 2),
            )
        return {polygons[polygon_id][0] for polygon_id in nearby_ids}

    route_counts, shared_counts = Counter(), Counter()
    for row, path, days in streets.held():
        straight_line_blocks = find_nearby_blocks(
            [(row.from_x, row.from_y), (row.to_x, row.to_y)]
        )
        route_blocks = (
            find_nearby_blocks(*map(streets.lines.get, path))
            if path
            else straight_line_blocks
        )
        route_counts.update((*block, day) for block in route_blocks for day in days)
        shared_counts.update(
            (*block, day)
            for block in route_blocks & straight_line_blocks
            for day in days
        )
    assert shared_counts < route_counts
    expected = [
        (*key, count, shared_counts[key]) for key, count in route_counts.items()
    ]
    assert_same_rows(
        shoots.street_path_exposure(spark, streets.city.tables.folder), expected
    )

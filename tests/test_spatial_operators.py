"""Test spatial operators against brute-force results, using integer coordinates with many exact ties."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from geopanel.operators import overlap, shape_index
from geopanel.operators.density import find_density_clusters
from geopanel.operators.footprint import disc_union_area
from geopanel.operators.nearest import find_nearest
from geopanel.operators.proximity import (
    join_within_radius,
    find_segment_candidates,
    join_segments_on_cells,
    compute_shape_distances,
)
from geopanel.operators.shape_index import EDGES_PER_CHAIN, ShapeIndex
from tests import plane
from tests.support import assert_same_rows, create_df, to_sorted_tuples

POINT_SCHEMA = "x double, y double"
OVERSIZED_SHAPE = [[[(-(10**7), -20), (10**7, -20), (0, -(10**7)), (-(10**7), -20)]]]


def random_points(seed, count, extent):
    rng = random.Random(seed)
    return [tuple(rng.randint(-extent, extent) for _ in "xy") for _ in range(count)]


def make_square(west, south, side):
    east, north = west + side, south + side
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


@pytest.mark.parametrize("radius, cell_size", [(5, 7), (5, 1000), (0, 4), (13, 0.5)])
def test_points_near_shapes_match_brute_force(spark, radius, cell_size):
    rng = random.Random(1)
    shapes = [*(plane.random_shape(rng, 25, 12) for _ in range(12)), OVERSIZED_SHAPE]
    for num_vertices in (EDGES_PER_CHAIN, EDGES_PER_CHAIN + 1, 3 * EDGES_PER_CHAIN + 5):
        vertices = sorted(
            random_points(num_vertices, num_vertices, 30),
            key=lambda point: math.atan2(*point),
        )
        shapes.append([[[*vertices, vertices[0]]]])
    points = random_points(2, 250, 35) + [(0, 0)] * 100
    index = ShapeIndex(
        plane.create_shape_df(spark, [*shapes, None]), ["shape_id"], radius, cell_size
    )
    expected = [
        (float(x), float(y), count, shape_id, float(squared_distance))
        for (x, y), count in Counter(points).items()
        for shape_id, shape in enumerate(shapes)
        if (squared_distance := plane.squared_distance_to_shape((x, y), shape))
        <= radius**2
    ]
    assert_same_rows(index.near(create_df(spark, points, POINT_SCHEMA)), expected)


@pytest.mark.parametrize("cell_size", [1, 1000])
def test_sums_near_handles_skewed_points_and_multiple_grid_levels(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(shape_index, "POINTS_PER_TASK", 20)
    rng = random.Random(3)
    shapes = [plane.random_shape(rng, 25, 12) for _ in range(8)]
    shapes.append([*OVERSIZED_SHAPE, [make_square(-5, -18, 6)]])
    points = random_points(4, 200, 35) + random_points(5, 150, 6) + [(0, -19)] * 30
    dated_points = [(*point, rng.randrange(2)) for point in points]
    index = ShapeIndex(plane.create_shape_df(spark, shapes), ["shape_id"], 5, cell_size)
    sums_df = index.sums_near(
        create_df(spark, dated_points, f"{POINT_SCHEMA}, day int"),
        ["shape_id"],
        ["day"],
        n="points",
    )
    expected = Counter(
        (shape_id, day)
        for x, y, day in dated_points
        for shape_id, shape in enumerate(shapes)
        if plane.squared_distance_to_shape((x, y), shape) <= 25
    )
    assert_same_rows(sums_df, [(*key, count) for key, count in expected.items()])
    assert sums_df.rdd.getNumPartitions() >= len(points) // 20


def test_duplicate_shapes_do_not_break_point_in_polygon(spark):
    shapes_df = plane.create_shape_df(
        spark, [[[make_square(0, 0, 100)]]] * 2
    ).selectExpr("*", "7 AS key")
    result_df = ShapeIndex(shapes_df, ["key"], 1).near(
        create_df(spark, [(50, 50)], POINT_SCHEMA)
    )
    assert to_sorted_tuples(result_df) == [(50.0, 50.0, 1, 7, 0.0)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_within_radius_matches_brute_force(spark, how):
    points = [(*point, n % 2) for n, point in enumerate(random_points(3, 200, 30))]
    sites = [(*point, n % 2) for n, point in enumerate(random_points(4, 30, 30))]
    joined_df = join_within_radius(
        create_df(spark, points, f"{POINT_SCHEMA}, day int"),
        create_df(spark, sites, "site_x double, site_y double, day int"),
        radius=5,
        on=["day"],
        how=how,
    )
    expected = Counter()
    for point in points:
        nearby_sites = [
            site[:2]
            for site in sites
            if site[2] == point[2] and math.dist(site, point) <= 5
        ]
        matches_by_join_type = {
            "inner": nearby_sites,
            "left": nearby_sites or [(None, None)],
            "left_semi": [()] if nearby_sites else [],
            "left_anti": [] if nearby_sites else [()],
        }
        expected.update((*point, *match) for match in matches_by_join_type[how])
    assert Counter(to_sorted_tuples(joined_df)) == expected


def test_segment_candidates_are_unique_for_mixed_lengths(spark):
    offsets = (
        random_points(5, 60, 6) + random_points(6, 6, 300) + random_points(7, 4, 10**8)
    )
    segments = [
        (segment_id, x, y, x + dx, y + dy)
        for segment_id, ((x, y), (dx, dy)) in enumerate(
            zip(random_points(8, 70, 30), offsets)
        )
    ]
    segments_df = create_df(
        spark, segments, "id int, x1 double, y1 double, x2 double, y2 double"
    )

    def starts_within_gap(a, b):
        return all(min(a[axis::2]) - 4 <= max(b[axis::2]) for axis in (1, 2))

    expected = [
        (a[0], b[0])
        for a in segments
        for b in segments
        if starts_within_gap(a, b) and starts_within_gap(b, a)
    ]
    result_df = find_segment_candidates(segments_df, segments_df, gap=4, cell_size=3)
    assert_same_rows(result_df.select("id", "other_id"), expected)


def test_single_long_segment_does_not_cause_join_explosion(spark):
    short_segments = [
        (x, y, x + 10, y)
        for x in range(0, 50_000, 1000)
        for y in range(0, 40_000, 1000)
    ]
    segments_df = create_df(
        spark,
        [*short_segments, (0, 0, 900_000, 100)],
        "x1 double, y1 double, x2 double, y2 double",
    )
    assert join_segments_on_cells(
        segments_df, segments_df, 100, (), 400
    ).count() < 10 * len(short_segments)


def test_disc_union_area_with_centres_on_scanline(spark):
    centres_df = spark.range(1000).selectExpr(
        "0 AS day", "id * 20D AS x", "200000D AS y"
    )
    ((_, area),) = disc_union_area(centres_df, ["day"], 200).collect()
    assert area == pytest.approx(999 * 20 * 400 + math.pi * 200**2, rel=0.012)


def test_shape_distances_match_brute_force(spark):
    rng = random.Random(9)
    shapes = [plane.random_shape(rng, 40, 8) for _ in range(14)]
    polygon_with_hole = [[make_square(100, 100, 100), make_square(140, 140, 50)]]
    shapes += [
        OVERSIZED_SHAPE,
        polygon_with_hole,
        [[make_square(115, 115, 5)]],
        [[make_square(160, 160, 5)]],
    ]
    expected = [
        (a, b, math.sqrt(squared_distance))
        for a, b in combinations(range(len(shapes)), 2)
        if (
            squared_distance := plane.squared_distance_between_shapes(
                shapes[a], shapes[b]
            )
        )
        <= 100
    ]
    assert (15, 16, 0.0) in expected
    assert_same_rows(
        compute_shape_distances(plane.create_shape_df(spark, shapes), 10), expected
    )


def compute_intersection_areas(spark, pairs):
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_df(
        spark, rows, f"n int, a {plane.POLYGONS_TYPE}, b {plane.POLYGONS_TYPE}"
    )
    edges_df = pairs_df.withColumns(
        {side: overlap.flatten_edges(side) for side in "ab"}
    )
    return [
        area
        for _, area in to_sorted_tuples(
            edges_df.select("n", overlap.intersection_area("a", "b"))
        )
    ]


def test_intersection_area_of_known_shapes(spark):
    lot = [[make_square(0, 0, 1000)]]
    bow_tie = [[[(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)]]]
    pairs_and_areas = [
        (lot, lot, 1e6),
        (lot, [[make_square(1000, 0, 50)]], 0),
        (lot, [[make_square(0, 999.4, 1000)]], 600),
        (lot, [[make_square(-50, -50, 2000), make_square(0, 0, 1000)]], 0),
        (lot, [[make_square(0, 0, 10)], [make_square(5, 5, 10)]], 175),
        (bow_tie, bow_tie, 50),
    ]
    actual = compute_intersection_areas(spark, [row[:2] for row in pairs_and_areas])
    assert actual == pytest.approx([row[2] for row in pairs_and_areas], abs=1e-6)


def test_intersection_area_matches_raster_approximation(spark):
    rng = random.Random(10)
    pairs = [[plane.random_shape(rng, 4, 12) for _ in "ab"] for _ in range(20)]
    step = 0.04
    x, y = np.meshgrid(np.arange(-16.013, 16, step), np.arange(-16.027, 16, step))

    def rasterize(shape):
        shape_mask = np.zeros(x.shape, bool)
        for rings in shape:
            polygon_mask = np.zeros(x.shape, bool)
            for (ax, ay), (bx, by) in plane.edges([rings]):
                polygon_mask ^= ((ay > y) != (by > y)) & (
                    x < ax + (bx - ax) * (y - ay) / (by - ay or 1)
                )
            shape_mask |= polygon_mask
        return shape_mask

    expected = [(rasterize(a) & rasterize(b)).sum() * step**2 for a, b in pairs]
    assert compute_intersection_areas(spark, pairs) == pytest.approx(expected, abs=0.3)


def test_finds_nearest_target_at_any_distance(spark):
    target_points = random_points(11, 300, 60) + [(5, 5)] * 50 + [(10**7, 0)]
    targets = list(enumerate(target_points))
    points = random_points(12, 200, 90) + random_points(13, 30, 10**7) + [(5, 6)] * 50
    result_df = find_nearest(
        create_df(spark, points, POINT_SCHEMA),
        create_df(
            spark,
            [(key, *point) for key, point in targets],
            f"id bigint, {POINT_SCHEMA}",
        ),
        "id",
        usual_distance=2,
    )
    expected = []
    for x, y in set(points):
        squared_distance, key = min(
            ((x - a) ** 2 + (y - b) ** 2, key) for key, (a, b) in targets
        )
        expected.append((float(x), float(y), key, math.sqrt(squared_distance)))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "count, extent, radius, least", [(500, 50, 5, 8), (900, 330, 25, 3)]
)
def test_density_clusters_match_brute_force(spark, count, extent, radius, least):
    points = list(dict.fromkeys(random_points(14, count, extent)))
    weights = [50 if i == 0 else 1 + i % 2 for i in range(len(points))]
    neighbours = [
        [j for j, b in enumerate(points) if math.dist(a, b) <= radius] for a in points
    ]
    core_labels = {
        i: i
        for i, neighbour_ids in enumerate(neighbours)
        if sum(weights[j] for j in neighbour_ids) >= least
    }

    def min_neighbour_label(i):
        return min(
            (core_labels[j] for j in neighbours[i] if j in core_labels), default=None
        )

    while core_labels != (
        propagated_labels := {i: min_neighbour_label(i) for i in core_labels}
    ):
        core_labels = propagated_labels
    expected = [
        (
            float(x),
            float(y),
            "core" if i in core_labels else "border",
            min_neighbour_label(i),
        )
        for i, (x, y) in enumerate(points)
        if min_neighbour_label(i) is not None
    ]
    rows = [(*point, weights[i], i) for i, point in enumerate(points)]
    locations_df = create_df(
        spark, rows, f"{POINT_SCHEMA}, weight bigint, first_id bigint"
    )
    assert_same_rows(find_density_clusters(locations_df, radius, least), expected)


def test_cells_connected_only_by_interior_core_point_form_one_cluster(spark):
    distant_outer_points = [(45, 104), (104, 45), (104, 104)]
    rows = [
        (*point, 9, n)
        for n, point in enumerate([(-5, -5), (60, 60), *distant_outer_points])
    ]
    result_df = find_density_clusters(
        create_df(spark, rows, f"{POINT_SCHEMA}, weight bigint, first_id bigint"),
        100,
        9,
    )
    assert {row[2:] for row in to_sorted_tuples(result_df)} == {("core", 0)}


def test_disc_union_area_matches_closed_form(spark):
    rng, radius = random.Random(15), 200
    distances = [0] * 150 + [rng.uniform(0, 500) for _ in range(50)]
    centres, expected = [], []
    for key, distance in enumerate(distances):
        x, y = (rng.uniform(-3000, 3000), rng.uniform(-3000, 3000)) if key else (0, 0)
        centres += [(key, x, y), (key, x + 0.6 * distance, y + 0.8 * distance)]
        angle = 2 * math.acos(min(distance / 2 / radius, 1))
        expected.append(radius**2 * (2 * math.pi - angle + math.sin(angle)))
    areas_df = disc_union_area(
        create_df(spark, centres, f"key int, {POINT_SCHEMA}"), ["key"], radius
    )
    assert [area for _, area in to_sorted_tuples(areas_df)] == pytest.approx(
        expected, rel=0.01
    )

"""Tests for pairwise results where duplicates and nodes with many street names cause high fan-out."""

from collections import Counter
from itertools import permutations

from geopanel.plans import adjacency, street_audit
from geopanel.plans.streets import generate_street_pairs
from geopanel.queries import maps
from geopanel.sources.tables import SCHEMAS
from tests import cities
from tests.support import assert_same_rows, create_df

STREET_INDEX_SCHEMA = "nodeid bigint, street string, copies bigint, x double, y double"


def test_overlaps_of_duplicate_and_contained_features(spark, folder_of):
    lot_area = 300.0 * 200
    assert_same_rows(
        maps.block_overlaps(spark, folder_of("awkward")),
        [
            (958, 959, False, 2500.0),
            (961, 962, False, lot_area),
            (961, 979, False, lot_area),
            (962, 979, False, lot_area),
            (963, 964, True, lot_area),
            (963, 986, True, lot_area),
            (964, 986, True, lot_area),
        ],
    )


def test_duplicate_features_are_paired_across_buckets(spark):
    rows = [
        (n, 1, 1, 1, cities.make_polygon(cities.make_box(50 * (n % 2), 0, 100, 100)))
        for n in range(15)
    ]
    result_df = adjacency.find_overlaps(
        create_df(spark, rows, SCHEMAS["tax_blocks"]), owners_per_band=2
    )
    pairs = [(a, b) for b in range(15) for a in range(b)]
    assert_same_rows(
        result_df, [(a, b, True, 5e3 if a % 2 or b % 2 else 1e4) for a, b in pairs]
    )


def test_blocks_with_identical_geometry_are_all_neighbours(spark):
    lots = [
        cities.make_polygon(cities.make_box(west, 0, west + 100, 100))
        for west in (0, 150)
    ]
    rows = [(n, 1, n % 10, 1, lots[n % 2]) for n in range(25)]
    result_df = adjacency.neighbours(
        create_df(spark, rows, SCHEMAS["tax_blocks"]), owners_per_band=2
    )
    pairs = permutations(range(10), 2)
    assert_same_rows(result_df, [(1, a, 1, b, 50.0 * ((a + b) % 2)) for a, b in pairs])


def test_ambiguous_pairs_at_nodes_with_many_names(spark):
    names_by_node = {1: "AB", 2: "ABCDEF", 3: "DEFGH", 4: "GH", 5: "AH"}
    rows = [
        (node, name, 1, node, 0)
        for node, names in names_by_node.items()
        for name in names
    ]
    result_df = street_audit.find_ambiguous_pairs(
        create_df(spark, rows, STREET_INDEX_SCHEMA), usual_names=2
    )
    first_node_by_pair = {"AB": 1, "DE": 2, "DF": 2, "EF": 2, "GH": 3}
    assert_same_rows(
        result_df, [(*pair, 2, node, 1.0) for pair, node in first_node_by_pair.items()]
    )


def test_street_names_at_node_are_paired_across_buckets(spark):
    names = [None, *"AAABCDEFG"]
    rows = [(1, name, count, 0, 0) for name, count in Counter(names).items()]
    index_df = create_df(spark, rows, STREET_INDEX_SCHEMA)
    pair_counts = Counter(
        (a, b) for i, a in enumerate(names) for j, b in enumerate(names) if i != j
    )
    result_df = generate_street_pairs(index_df, names_per_band=3).select(
        "street_a", "street_b", "copies"
    )
    assert_same_rows(result_df, [(*pair, count) for pair, count in pair_counts.items()])

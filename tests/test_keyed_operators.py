"""Test keyed, ordering, graph and text operators against brute-force results."""

import random
from itertools import accumulate, product

import numpy as np
import pytest

from geopanel.operators.bootstrap import bootstrap_ratio_interval
from geopanel.operators.components import with_components
from geopanel.operators.keyed import (
    skew_join,
    distinct_join_keys,
    get_latest_records,
    replicate_rows,
)
from geopanel.operators.running import (
    with_row_index,
    with_preceding,
    with_range_buckets,
)
from geopanel.operators.spelling import find_similar_texts
from tests.support import (
    AGGRESSIVE_SKEW_JOIN_SETTINGS,
    assert_same_rows,
    edit_distance,
    get_executed_plan,
    create_df,
    settings,
    to_sorted_tuples,
)


def test_skew_join_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS v"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        joined_df = skew_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").max("v", "count")
        )


@pytest.mark.parametrize(
    "max_bytes, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_join_keys_are_broadcast_only_below_size_threshold(spark, max_bytes, join):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        keys_df = distinct_join_keys(
            create_df(spark, zip([3, 3, 7, None]), "id bigint"),
            "id",
            max_bytes=max_bytes,
        )
        joined_df = skew_join(spark.range(100), keys_df, ["id"], "left_semi")
        assert join in get_executed_plan(joined_df) and to_sorted_tuples(joined_df) == [
            (3,),
            (7,),
        ]


def test_get_latest_records_keeps_whole_rows_and_drops_null_keys(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 3, None),
        ("a", 3, None),
        ("b", 2, "only"),
        (None, 9, "lost"),
    ]
    latest_df = get_latest_records(
        create_df(spark, rows, "key string, version int, value string"),
        "key",
        "version",
    )
    assert to_sorted_tuples(latest_df) == [("a", 3, None), ("b", 2, "only")]


def test_replicate_rows_emits_numbered_copies(spark):
    replicated_df = replicate_rows(
        create_df(spark, [(0,), (1,), (3,), (7,)], "times int"), "times", chunk=3
    )
    assert to_sorted_tuples(replicated_df) == [
        (times, i + 1) for times in (1, 3, 7) for i in range(times)
    ]


def test_running_aggregates_span_bucket_boundaries(spark):
    rng = random.Random(1)
    sort_keys = sorted([-(2**63), 2**63 - 1, *rng.sample(range(10**6), 300)])
    rows = [(rng.choice("aab"), sort_key, rng.randint(-9, 9)) for sort_key in sort_keys]
    bucketed_df = with_range_buckets(
        create_df(spark, rows, "key string, at bigint, v bigint"), "at", 7
    )
    result_df = with_preceding(
        bucketed_df, ["key"], ["at"], total=("sum", "v"), most=("max", "v")
    )
    expected = []
    for i, (key, sort_key, _) in enumerate(rows):
        preceding_values = [
            value for other_key, _, value in rows[:i] if other_key == key
        ]
        expected.append(
            (key, sort_key, sum(preceding_values), max(preceding_values, default=None))
        )
    assert_same_rows(result_df.select("key", "at", "total", "most"), expected)
    assert (
        max(size for _, size in to_sorted_tuples(bucketed_df.groupBy("bucket").count()))
        < 80
    )


def test_row_index_numbers_duplicates_consecutively(spark):
    sort_keys = [5] * 40 + list(range(-30, 50))
    indexed_df = with_row_index(
        create_df(spark, zip(sort_keys), "at bigint"), "at", "position"
    )
    assert to_sorted_tuples(indexed_df) == list(enumerate(sorted(sort_keys)))


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    sizes = [1500, 700, 2, 1, 1]
    offsets = [0, *accumulate(sizes)]
    edges = [(node, node + 1) for node in range(1499)]
    edges += [(node, 1500) for node in range(1500, 2200)]
    edges += [(2200, 2201), (2201, 2200), (2202, 2202)]
    edges_df = create_df(spark, edges, "a bigint, b bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = with_components(
            spark.range(offsets[-1]), "id", edges_df, edges_per_merge=20
        )
    nodes_by_component = {}
    for node, component in to_sorted_tuples(components_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(start, end)) for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("longest_short", [3, 7, 48])
def test_find_similar_texts_matches_brute_force(spark, longest_short):
    rng = random.Random(2)
    texts, candidates = (
        {"".join(rng.choices("aé😀", k=rng.randint(0, 10))) for _ in range(150)}
        for _ in "ab"
    )
    long_text = "".join(rng.choices("abcdef", k=300))
    texts.add(f"x{long_text[:200]}{long_text[201:]}")
    candidates.add(long_text)
    input_dfs = (
        create_df(spark, zip(names), "name string") for names in (texts, candidates)
    )
    matches_df = find_similar_texts(*input_dfs, longest_short)
    distances = ((a, b, edit_distance(a, b)) for a, b in product(texts, candidates))
    assert_same_rows(matches_df, [pair for pair in distances if pair[2] <= 2])


@pytest.mark.parametrize("bag_size", [1, 60, 2000])
def test_bootstrap_interval_is_deterministic_and_matches_numpy_resampling(
    spark, bag_size
):
    rng = np.random.default_rng(3)
    groups = {
        size: np.column_stack([rng.poisson(6, size), rng.gamma(2, 1, size)])
        for size in (1, 2, 3, 12, 300)
    }
    groups[3][0, 1] = 0
    rows = [
        (key, unit_id, *unit)
        for key, units in groups.items()
        for unit_id, unit in enumerate(units)
    ]
    units_df = create_df(
        spark, rows, "key int, unit_id bigint, numerator double, denominator double"
    )
    intervals = to_sorted_tuples(
        bootstrap_ratio_interval(units_df, "key", bag_size=bag_size)
    )

    assert intervals == to_sorted_tuples(
        bootstrap_ratio_interval(units_df.repartition(5), "key", bag_size=bag_size)
    )
    assert len(set(intervals[0][2:])) == 1
    for key, count, ratio, low, high in intervals:
        sums = groups[key][rng.integers(key, size=(20_000, key))].sum(axis=1)
        ratios = np.divide(*sums[sums[:, 1] > 0].T)
        bounds = np.quantile(ratios, [0.005, 0.05, 0.95, 0.995]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert count == key
        assert ratio == pytest.approx(np.divide(*groups[key].sum(axis=0)))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]

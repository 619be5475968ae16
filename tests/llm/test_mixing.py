import random
from collections import Counter

import pytest

from geopanel.llm import mixing, partitioning
from geopanel.llm.mixing import MixConfig
from tests.llm.corpus import assert_native_plan, add_conflicting_columns, split_words
from tests.support import assert_same_rows, create_df, to_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def reference_targets(sizes, weights, total_share=1.5, max_copies=2):
    targets, budget, remaining = {}, total_share * sum(sizes.values()), set(sizes)
    while True:
        total_weight = sum(weights[source] for source in remaining)
        quotas = {
            source: budget * weights[source] / total_weight for source in remaining
        }
        capped = {
            s: max_copies * sizes[s]
            for s in remaining
            if quotas[s] > max_copies * sizes[s]
        }
        if not capped:
            return targets | quotas
        targets, budget, remaining = (
            targets | capped,
            budget - sum(capped.values()),
            remaining - set(capped),
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "\uffff", None], [9, 1, 4, 3, 2, 1, 4], k=3000
    )
    generated = [
        (n, "w\t" * rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    return [
        *generated,
        (-1, None, "a"),
        (-2, "", "void"),
        (-3, "x " * 30_000, "hot"),
        (None, "a", "B"),
    ]


def test_sources_reach_their_targets(spark, rows):
    docs = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "size", "target", "weight", "copies", "draw"
    )
    weights = mixing.cyclic_weights(docs, (3, 1, 2))
    sorted_sources = ["B", "a", "hot", "void", "é", "\uffff", "😀", None]
    assert dict(weights.collect()) == dict(zip(sorted_sources, [3, 1, 2] * 3))

    allocation = mixing.allocate_copies(docs, weights)
    assert_native_plan(allocation)
    rows_by_id = {row.doc_id: row for row in allocation.collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(split_words(text))
        sampled_sizes[source] += rows_by_id[doc_id].taken
    targets = reference_targets(sizes, dict(weights.collect()))
    for doc_id, text, source in rows:
        row, size = rows_by_id[doc_id], len(split_words(text))
        assert (row.size, row.source_size) == (size, sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken == size * row.copies and 0 <= row.copies <= 2
        assert abs(sampled_sizes[source] - targets[source]) <= 30
        assert not size or abs(row.copies - targets[source] / sizes[source]) < 1

    mixed = mixing.mix_sources(docs.repartition(5), weights)
    assert mixed.columns == docs.columns
    copies = {doc_id: row.copies for doc_id, row in rows_by_id.items() if row.copies}
    assert dict(mixed.groupBy("doc_id").count().collect()) == copies


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "fits_broadcast", lambda sources: False)
    docs = create_df(
        spark, [(n, "w " * (1, 2, 10)[n % 3], "s") for n in range(6000)], SCHEMA
    )
    # Inclusion probabilities of 0.2, 0.4 and 1 sample 11 of every 13 words.
    config = MixConfig(total_share=11 / 13, length_bias=1)
    allocation = mixing.allocate_copies(
        docs, create_df(spark, [("s", 1.0)], WEIGHTS), config
    )
    rates = dict(allocation.groupBy("size").avg("copies").collect())
    assert (
        rates == pytest.approx({1: 0.2, 2: 0.4, 10: 1.0}, abs=0.03) and rates[10] == 1
    )


def test_handles_duplicate_rows_and_invalid_weights(spark):
    docs = create_df(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (2, "c", "t"), (3, "d", "u")], SCHEMA
    )
    weights = create_df(
        spark, [("s", 1.0), ("s", 2.0), ("t", float("nan")), ("t", None)], WEIGHTS
    )
    expected = [*[(1, 2, 4, 8.0, 2, 4)] * 2, (2, 1, 1, 0.0, 0, 0), (3, 1, 1, 0.0, 0, 0)]
    assert_same_rows(mixing.allocate_copies(docs, weights), expected)


def test_empty_input(spark):
    docs = create_df(spark, [], SCHEMA)
    assert (
        to_sorted_tuples(
            mixing.allocate_copies(docs, mixing.cyclic_weights(docs, (1,)))
        )
        == []
    )

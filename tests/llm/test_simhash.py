import numpy as np
import pytest
import xxhash

from geopanel.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from geopanel.llm.vantage_tree import VantageTree
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def reference_simhash(text):
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def reference_pairs(values, max_distance):
    values = np.unique(values)
    within_distance = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    return [
        (int(values[a]), int(values[b]))
        for a, b in zip(*np.nonzero(np.triu(within_distance, 1)))
    ]


@pytest.fixture(scope="module")
def rows():
    edited_words = generate_text(0, 600).split()
    texts = []
    for step in range(120):
        edited_words[step * 5] = f"edit{step}"
        texts.append(" ".join(edited_words))
    texts += [generate_text(seed, seed) for seed in range(40)]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one",
        "ÉA b",
        "éa b",
        "a\xa0b c",
        "a\x1cb c",
        "a b\tc",
    ]
    texts += [generate_text(1, 70_000), *[generate_text(7, 50)] * 60]
    return [
        *enumerate(texts),
        (5, texts[5]),
        (None, texts[0]),
        (None, generate_text(99, 9)),
        (0, "twin id"),
    ]


def test_groups_match_brute_force(spark, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in reference_pairs(fingerprints, 3):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    assert any(
        (a ^ b) % 2**64 and ((a ^ b) % 2**64).bit_count() > 3
        for a in components
        for b in components[a]
    )

    def get_min_doc_id(value):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = add_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "component", "first"
    )
    expected = [
        (row[0], value, get_min_doc_id(value)) for row, value in zip(rows, fingerprints)
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    representatives = {min(members) for members in components.values()}
    assert_same_rows(
        deduped.select("doc_id"),
        [(get_min_doc_id(value),) for value in representatives],
    )


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_finds_each_pair_exactly_once_across_shards(spark, max_distance):
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**63), 2**63, 1500)
    # Skew the data by clustering a third of the points around one centre.
    values = np.concatenate([np.tile(centres, 2), np.repeat(centres[0], 1500)])
    for _ in range(4):
        values ^= rng.integers(2, size=len(values)) << rng.integers(
            64, size=len(values)
        )
    df = create_df(spark, [(None,), *zip(values.tolist())], "fingerprint bigint")
    actual = find_near_duplicate_pairs(
        df, SimHashConfig(max_distance=max_distance, shard_rows=100)
    )
    assert sorted(zip(*actual.toArrow().to_pydict().values())) == reference_pairs(
        values, max_distance
    )


def test_shards_are_balanced_with_bounded_replication():
    points = np.random.default_rng(3).integers(2**64 - 1, size=50_000, dtype=np.uint64)
    shards = [
        members for _, members in VantageTree.fit(0, 3, points[:4096], 64).route(points)
    ]
    assert sum(len(primaries) for primaries, _ in shards) == len(points)
    assert max(len(primaries) for primaries, _ in shards) < 2.5 * len(points) / 64
    assert sum(len(replicas) for _, replicas in shards) < 2.5 * len(points)


def test_single_large_shard_matches_brute_force():
    rng = np.random.default_rng(4)
    values = np.tile(rng.integers(-(2**63), 2**63, 1500), 3)
    for _ in range(2):
        values ^= rng.integers(2, size=len(values)) << rng.integers(
            64, size=len(values)
        )
    points = np.unique(values).view(np.uint64)
    blocks = [
        b for half in (0, 1) for b in VantageTree(half, 3, {}).pairs(points, points[:0])
    ]
    actual = np.sort(np.concatenate(blocks, axis=1).astype(np.int64), axis=0)
    assert sorted(zip(*actual.tolist())) == reference_pairs(values, 3)


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()

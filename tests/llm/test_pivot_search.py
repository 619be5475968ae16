import math

import numpy as np
import pytest

from geopanel.llm import annuli
from geopanel.llm.pivot_search import PivotIndex, quantize
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_df

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows, queries, k, exclude_own_id=True):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id or not exclude_own_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def make_clustered_vectors(seed, count, dim):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-60, 60, (12, dim))
    return centroids[rng.integers(12, size=count)] + rng.integers(-4, 5, (count, dim))


def test_search_across_shards_and_query_batches_matches_brute_force(spark):
    points = make_clustered_vectors(0, 1500, 6)
    points[::3], points[1::50], points[7] = points[0], 0, points[7] * 40
    rows = list(zip(range(1000, -500, -1), points.tolist()))
    vectors = add_conflicting_columns(
        create_df(spark, rows, SCHEMA), "shard", "pivot", "score", "query_id"
    )
    index = PivotIndex.build(vectors, shard_rows=70, sample_rows=200)
    actual = index.search(vectors.filter("vec_id % 7 = 0"), 20, lane_queries=25)
    assert_same_rows(
        actual, brute_force(rows, [row for row in rows if row[0] % 7 == 0], 20)
    )
    assert (
        max(row["count"] for row in index.entries.groupBy("shard").count().collect())
        < 200
    )


@pytest.mark.parametrize("exclude_own_id", [True, False])
def test_handles_edge_case_and_invalid_vectors(spark, exclude_own_id):
    int32_max = 2**31 - 1
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [int32_max, int32_max - 1, 1]),
        (5, [int32_max, int32_max - 1, 2]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1, None]),
        (None, [9, 9]),
        (8, [2**62]),
        (1, [1, 2]),
        (3, [6]),
    ]
    queries = [*valid_rows, (9, [1, 0, -1, 7, 7])]
    index = PivotIndex.build(create_df(spark, valid_rows + invalid_rows, SCHEMA))
    actual = index.search(
        create_df(spark, queries + invalid_rows, SCHEMA),
        9,
        exclude_own_id=exclude_own_id,
    )
    assert_same_rows(actual, brute_force(valid_rows, queries, 9, exclude_own_id))


def test_empty_index_or_queries(spark):
    empty_df = create_df(spark, [], SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], SCHEMA)
    assert PivotIndex.build(empty_df).search(single_row_df, 3).isEmpty()
    assert PivotIndex.build(single_row_df).search(empty_df, 3).isEmpty()


def test_prunes_candidates_across_shards_on_unclustered_data(spark, monkeypatch):
    points = np.random.default_rng(2).integers(-20, 21, (4000, 32))
    rows = list(enumerate(points.tolist()))
    index = PivotIndex.build(create_df(spark, rows, SCHEMA), shard_rows=40)
    shard_ids = np.array([row.shard for row in index.entries.orderBy("id").collect()])
    original_visit = PivotIndex._visit
    candidate_counts = []

    def count_candidates(self, probes, *args):
        for probe in probes.collect():
            scores = points[shard_ids == probe.shard] @ probe.vector
            candidate_counts.append(min((scores >= probe.to_beat).sum(), 10))
        return original_visit(self, probes, *args)

    monkeypatch.setattr(PivotIndex, "_visit", count_candidates)
    actual = index.search(create_df(spark, rows[:30], SCHEMA), 9)
    assert_same_rows(actual, brute_force(rows, rows[:30], 9))
    # Without a score threshold, the 100 shards would return 1,000 candidates per query.
    assert sum(candidate_counts) < 30 * 200


@pytest.mark.parametrize("k", [5, 70])
def test_skips_shards_of_redundant_duplicates(spark, monkeypatch, k):
    points = make_clustered_vectors(3, 1200, 6)
    points[::2] = 3 * points[0]
    rows = list(zip(range(1200, 0, -1), points.tolist()))
    index = PivotIndex.build(create_df(spark, rows, SCHEMA), shard_rows=20)
    shards_with_duplicates = {
        row.shard for row in index.entries.filter("id % 2 = 0").collect()
    }
    original_visit, visited = PivotIndex._visit, set()

    def record_visits(self, probes, *args):
        visited.update(probe.shard for probe in probes.collect())
        return original_visit(self, probes, *args)

    monkeypatch.setattr(PivotIndex, "_visit", record_visits)
    queries = rows[:20] + rows[-20:]
    assert_same_rows(
        index.search(create_df(spark, queries, SCHEMA), k),
        brute_force(rows, queries, k),
    )
    assert (
        len(shards_with_duplicates) >= 29
        and len(visited & shards_with_duplicates) <= k // 20 + 4
    )


def test_bounds_prune_most_candidates_on_clustered_data():
    points = make_clustered_vectors(1, 6000, 16)
    pivots = annuli.fit_pivots(points[:1000], 60)
    shard = annuli.Shard(
        pivots, np.arange(6000), points, *annuli.find_nearest_pivots(points, pivots)
    )
    _, _, scores = shard.search(points[:100], np.full(100, annuli.NO_SCORE), 5)
    assert (scores.reshape(100, 5) == np.sort(points[:100] @ points.T)[:, :-6:-1]).all()
    assert shard.scores_computed < 0.2 * 100 * 6000


def test_quantize_floors_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark, [([0.5, -0.01, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantize("v", 64)).first()[0] == [32, -1, None, None, None]

"""Exact top-k inner product search using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish, Ooi, Tan, Yu and
Zhang, "iDistance", TODS 2005). The index is range-partitioned into shards on that key, so a hot
pivot or a heavily duplicated vector spans several shards. Ties are broken by smallest id, so a
shard holding only duplicates beyond a vector's first k cannot affect the result and is skipped.

Each query searches its highest-priority shard first to establish a score threshold. It then probes
the remaining shards in rounds of increasing size, using the triangle inequality to prune both
shards and the annuli within them (`geopanel.llm.annuli`). Each round tightens the threshold, so the
number of candidates returned per query grows only logarithmically with the shard count.

Pivot selection affects performance, never the result. On unclustered data little is pruned, and the
cost approaches that of a blocked matrix multiplication.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    row_number,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.llm import annuli
from geopanel.llm.annuli import NO_SCORE, Annuli
from geopanel.llm.batches import positions_in_runs
from geopanel.llm.partitioning import bounded_sample
from geopanel.operators.keyed import salted_join
from geopanel.session import materialize, get_shuffle_partition_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds the directory, which is collected to the driver. Past this limit, shards grow instead.
MAX_SHARDS = 2**18

_MIN_SHARDS = 8
_WAVE_GROWTH = 16
_MAX_SQUARED_NORM = 2.0**63 * (1 - 1e-9)
_BOUNDS_BATCH_SIZE = 2**18
_PROBE_SCHEMA = "query_id long, vector array<long>, to_beat long, shard int"


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where the value is not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """A sharded index of integer vectors, with a directory of the annuli in each shard.

    Index and query rows are dropped if the id, the vector or any component is null, or if the
    squared norm overflows a long. Rows are deduplicated by id, keeping the smallest vector.
    Vectors of unequal length are zero-padded, and other columns are ignored.

    Attributes:
        entries: Every vector with its id, key and shard.
        directory: One annulus per shard and pivot, sorted by key.
        shard_of: The shard id of each annulus.
        copies_before: For an annulus of identical vectors, the number of known duplicates with
            smaller ids.
    """

    entries: DataFrame
    directory: Annuli
    shard_of: np.ndarray
    copies_before: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        max_pivots: int = 1024,
        sample_rows: int = 16_384,
        shard_rows: int = 65_536,
        id_column: str = "vec_id",
        vector_column: str = "vector",
    ) -> PivotIndex:
        """Build the index, using k-means centroids of at most ``sample_rows`` vectors as pivots."""
        valid_df = materialize(_get_valid_vectors(vectors, id_column, vector_column))
        row_count, dim = valid_df.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first()
        sample = _to_matrix(
            bounded_sample(valid_df, sample_rows, row_count, "id").toArrow()["vector"],
            dim,
        )
        pivots = annuli.fit_pivots(sample, min(math.isqrt(row_count), max_pivots))

        def add_pivot_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _to_matrix(batch["vector"], dim)
                keys = [
                    *annuli.find_nearest_pivots(points, pivots),
                    annuli.norms(points),
                ]
                names = ["id", "vector", "pivot", "distance", "norm"]
                yield pa.record_batch([*batch.columns, *map(pa.array, keys)], names)

        num_shards = min(
            max(math.ceil(row_count / shard_rows), _MIN_SHARDS), MAX_SHARDS
        )
        schema = "id long, vector array<long>, pivot long, distance double, norm double"
        entries = materialize(
            valid_df.mapInArrow(add_pivot_keys, schema)
            .repartitionByRange(num_shards, "pivot", "distance", "id")
            .withColumn("shard", spark_partition_id())
        )
        annulus_stats = (
            entries.withColumn("digest", xxhash64("pivot", "distance", "vector"))
            .groupBy("shard", "pivot")
            .agg(
                *named_exprs(
                    inner="min(distance)", outer="max(distance)", norm="max(norm)"
                ),
                *named_exprs(
                    size="count(*)", lowest="min(digest)", highest="max(digest)"
                ),
            )
            .toArrow()
            .sort_by([("shard", "ascending"), ("pivot", "ascending")])
        )
        shard_ids, *bounds, sizes, min_digests, max_digests = (
            c.to_numpy() for c in annulus_stats.columns
        )
        preceding_duplicates = _count_preceding_duplicates(
            sizes, min_digests, max_digests
        )
        return cls(
            entries.drop("norm"),
            Annuli(pivots, *bounds),
            shard_ids,
            preceding_duplicates,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        exclude_own_id: bool = True,
        lane_queries: int = 65_536,
        id_column: str = "vec_id",
        vector_column: str = "vector",
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by smallest id. A query with fewer than ``k`` candidates returns them all,
        so an empty index returns no rows. Identical query vectors are searched once. Each task
        handles one shard and about ``lane_queries`` queries; a shard probed by more queries is
        replicated across several tasks.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_df = _get_valid_vectors(queries, id_column, vector_column).toDF(
            "query_id", "vector"
        )
        valid_df = materialize(valid_df)
        distinct_df = valid_df.groupBy("vector").agg(
            *named_exprs(query_id="min(query_id)")
        )
        # Fetch one extra hit so that each duplicate query still has k after excluding its own id.
        fetch_k = k + exclude_own_id
        top_k_df = self._reaching(fetch_k)._best(
            distinct_df.select(*valid_df.columns), fetch_k, lane_queries
        )
        hits_expr = (
            "filter(hits, hit -> hit.vec_id != query_id)" if exclude_own_id else "hits"
        )
        return (
            salted_join(valid_df, top_k_df, ["vector"], "query_id")
            .selectExpr(
                "query_id",
                f"posexplode(slice({hits_expr}, 1, {int(k)})) AS (place, hit)",
            )
            .selectExpr(
                "query_id", "place + 1 AS rank", "hit.vec_id", "-hit.loss AS score"
            )
        )

    def _reaching(self, k: int) -> PivotIndex:
        """Return the index with its directory pruned to annuli that can appear in the top ``k``."""
        mask = self.copies_before < k
        directory = self.directory.only(mask)
        return PivotIndex(
            self.entries, directory, self.shard_of[mask], self.copies_before[mask]
        )

    def _best(self, queries: DataFrame, k: int, lane_queries: int) -> DataFrame:
        """Return each query's ``vector`` and its top ``hits``, sorted by loss (negated score)."""
        empty_hits_expr = "cast(array() AS array<struct<loss: long, vec_id: long>>)"
        threshold_expr = f"coalesce(-get(hits, {k - 1}).loss, {NO_SCORE}L) AS to_beat"
        merge_expr = (
            f"slice(sort_array(hits || coalesce(found, array())), 1, {k}) AS hits"
        )
        top_k_df = materialize(queries.select("*", *named_exprs(hits=empty_hits_expr)))
        shard_ranks = range(1)
        while shard_ranks.start < len(np.unique(self.shard_of)):
            probes = self._probes(
                top_k_df.selectExpr("query_id", "vector", threshold_expr), shard_ranks
            )
            joined_df = top_k_df.join(
                self._visit(probes, k, lane_queries), "query_id", "left"
            )
            top_k_df = materialize(
                joined_df.selectExpr("query_id", "vector", merge_expr)
            )
            shard_ranks = range(shard_ranks.stop, shard_ranks.stop * _WAVE_GROWTH)
        return top_k_df.select("vector", "hits")

    def _probes(self, queries: DataFrame, shard_ranks: range) -> DataFrame:
        """Route each query to the shards at ``shard_ranks`` in its own priority order.

        Shards whose upper bound is below the query's score threshold are pruned.
        """
        directory = self.directory
        shard_ids, offsets = np.unique(self.shard_of, return_index=True)
        block_size = _BOUNDS_BATCH_SIZE // len(self.shard_of) + 1

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                b.slice(start, block_size)
                for b in batches
                for start in range(0, len(b), block_size)
            )
            for block in blocks:
                query_vectors = _to_matrix(block["vector"], directory.pivots.shape[1])
                priorities = np.maximum.reduceat(
                    directory.promise(query_vectors), offsets, axis=1
                )
                upper_bounds = np.maximum.reduceat(
                    directory.ceiling(query_vectors), offsets, axis=1
                )
                candidates = np.argsort(-priorities, axis=1, kind="stable")[
                    :, shard_ranks.start : shard_ranks.stop
                ]
                thresholds = block["to_beat"].to_numpy()[:, None]
                rows, cols = np.nonzero(
                    np.take_along_axis(upper_bounds, candidates, axis=1) >= thresholds
                )
                yield block.take(rows).append_column(
                    "shard", pa.array(shard_ids[candidates[rows, cols]])
                )

        return queries.mapInArrow(route_queries, _PROBE_SCHEMA)

    def _visit(self, probes: DataFrame, k: int, lane_queries: int) -> DataFrame:
        """Search the probed shards and return each query's top ``k`` hits as ``found``."""
        pivots = self.directory.pivots

        def search_shard(entries: pa.Table, probes: pa.Table) -> pa.Table:
            ids, pivot, distance = (
                entries[c].to_numpy() for c in ("id", "pivot", "distance")
            )
            points, query_vectors = (
                _to_matrix(t["vector"], pivots.shape[1]) for t in (entries, probes)
            )
            query_ids = probes["query_id"].to_numpy()
            shard = annuli.Shard(pivots, ids, points, pivot, distance)
            query_idx, vec_ids, scores = shard.search(
                query_vectors, probes["to_beat"].to_numpy(), k
            )
            return pa.table(
                {"query_id": query_ids[query_idx], "loss": -scores, "vec_id": vec_ids}
            )

        entries, probes = self._in_lanes(probes, lane_queries)
        cogrouped = entries.groupBy("shard", "lane").cogroup(
            probes.groupBy("shard", "lane")
        )
        rank_window = Window.partitionBy("query_id").orderBy("loss", "vec_id")
        return (
            cogrouped.applyInArrow(
                search_shard, "query_id long, loss long, vec_id long"
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .groupBy("query_id")
            .agg(*named_exprs(found="collect_list(struct(loss, vec_id))"))
        )

    def _in_lanes(self, probes: DataFrame, lane_queries: int) -> list[DataFrame]:
        """Return the entries and probes, salted with a ``lane`` column to bound probes per task."""
        # One row per shard, so at most MAX_SHARDS rows.
        lane_counts_df = materialize(
            probes.groupBy("shard").agg(
                *named_exprs(lanes=f"ceil(count(*) / {int(lane_queries)})")
            )
        )
        salt_specs = (
            (self.entries, "explode(sequence(0L, lanes - 1))"),
            (probes, "pmod(xxhash64(query_id), lanes)"),
        )
        return [
            df.join(broadcast(lane_counts_df), "shard")
            .select(*df.columns, *named_exprs(lane=salt_expr))
            .repartition(get_shuffle_partition_count(df.sparkSession), "shard", "lane")
            for df, salt_expr in salt_specs
        ]


def _get_valid_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long").alias("id"),
        evaluate_once(col(vector_column).cast("array<long>")).alias("vector"),
    )
    squared_norm = expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")
    valid_df = typed_df.filter(
        col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _count_preceding_duplicates(
    sizes: np.ndarray, min_digests: np.ndarray, max_digests: np.ndarray
) -> np.ndarray:
    """Count the rows preceding each annulus within a run of annuli that share a single digest."""
    is_uniform = min_digests == max_digests
    offsets = sizes.cumsum() - sizes
    continues_run = np.zeros(len(sizes), bool)
    continues_run[1:] = (
        is_uniform[1:] & is_uniform[:-1] & (min_digests[1:] == min_digests[:-1])
    )
    return offsets - np.maximum.accumulate(np.where(continues_run, 0, offsets))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``dim`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(vectors), dim)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    cols = positions_in_runs(lengths)
    matrix = np.zeros((len(vectors), dim), np.int64)
    in_bounds = cols < dim
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix

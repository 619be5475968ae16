"""Group near-duplicate documents by SimHash, using exact search on sharded vantage-point trees.

Fingerprints are deduplicated before the search, so exact duplicates count as a single point. The
distinct fingerprints are partitioned into the overlapping shards of `geopanel.llm.vantage_tree`,
each task finds the pairs in its shard, and connected components merges the pairs into groups.
"""

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from geopanel.llm.expressions import document_key, null_to_empty
from geopanel.llm.partitioning import bounded_sample
from geopanel.llm.vantage_tree import HALF_MASKS, VantageTree
from geopanel.operators.components import with_components
from geopanel.operators.keyed import salted_join
from geopanel.session import (
    materialize,
    repartition_for_parsing,
    get_shuffle_partition_count,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42

_MIN_SHARDS = 8
_SAMPLE_PER_SHARD = 64
_SHINGLE_BATCH_SIZE = 2**16

PairBlocks = Iterator[np.ndarray]


@dataclass(frozen=True)
class SimHashConfig:
    """Matching criteria, shard sizing and column names for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        shard_rows: Target number of distinct fingerprints per shard.
        max_sample: Maximum number of fingerprints collected to choose the shard boundaries.
            Like ``shard_rows``, it affects only load balancing, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_rows: int = 100_000
    max_sample: int = 2**20
    id_column: str = "doc_id"
    text_column: str = "text"


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including repeats. Shingles are ASCII-lowercased words joined by spaces. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return arrow_udf(simhash_batch, "long")(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Grouping is transitive. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate input rows each produce an output row. Null ids sort last, so ``component_id`` is null
    only if every id in the group is null. Empty input produces empty output, and other columns are
    ignored.
    """
    return _assign_groups(docs, config).select(
        col("document.id").alias(config.id_column),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by smallest text hash.
    """
    canonical_df = (
        _assign_groups(docs, config).filter("document = first").select("document")
    )
    key = document_key(config.id_column, config.text_column)
    keyed_df = docs.select(struct("*").alias("row"), key.alias("document"))
    return (
        keyed_df.dropDuplicates(["document"])
        .join(canonical_df.distinct(), "document")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all near-duplicate pairs ``a < b`` of distinct, non-null ``fingerprint`` values."""
    distinct_df = materialize(fingerprints.select("fingerprint").dropna().distinct())
    pairs_df = _search_shards(distinct_df, config, lambda points, blocks: blocks)
    return pairs_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() are ASCII-only, which is intended here.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), signed=True)


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical document (``first``)."""
    fingerprints = materialize(
        repartition_for_parsing(docs).select(
            document_key(config.id_column, config.text_column).alias("document"),
            fingerprint(config.text_column, config.shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("document.id").isNull().alias("unnamed"), "document")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    edges = _search_shards(distinct_df.select("fingerprint"), config, _spanning_edges)

    components = materialize(with_components(distinct_df, "fingerprint", edges))
    canonical_df = components.groupBy("component").agg(
        F.min("senior")["document"].alias("first")
    )
    groups = salted_join(
        components.drop("senior"), canonical_df, ["component"], "fingerprint"
    )
    return salted_join(
        fingerprints, groups.drop("component"), ["fingerprint"], "document"
    )


def _search_shards(
    distinct_df: DataFrame,
    config: SimHashConfig,
    postprocess: Callable[[np.ndarray, PairBlocks], PairBlocks],
) -> DataFrame:
    """Search each shard and return ``postprocess(points, pairs)`` as columns ``a`` and ``b``."""
    row_count = distinct_df.count()
    max_shards = max(config.max_sample // _SAMPLE_PER_SHARD, 1)
    num_shards = min(
        max(math.ceil(row_count / config.shard_rows), _MIN_SHARDS), max_shards
    )
    sample_df = bounded_sample(
        distinct_df, num_shards * _SAMPLE_PER_SHARD, row_count, "fingerprint"
    )
    sample = _to_uint64(sample_df.toArrow()["fingerprint"])
    trees = [
        VantageTree.fit(half, config.max_distance, sample, num_shards)
        for half in range(len(HALF_MASKS))
    ]

    def route_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree in trees:
                yield _assign_shards(tree, _to_uint64(batch["fingerprint"]))

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches)
        points = _to_uint64(shard["fingerprint"])
        is_primary = shard["home"].to_numpy()
        pairs = trees[shard["half"][0].as_py()].pairs(
            points[is_primary], points[~is_primary]
        )
        for a, b in postprocess(points, pairs):
            yield pa.record_batch({"a": a.astype(np.int64), "b": b.astype(np.int64)})

    return (
        distinct_df.mapInArrow(
            route_fingerprints, "half long, shard long, home boolean, fingerprint long"
        )
        .repartition(
            get_shuffle_partition_count(distinct_df.sparkSession), "half", "shard"
        )
        .groupBy("half", "shard")
        .applyInArrow(search_shard, "a long, b long")
    )


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _assign_shards(tree: VantageTree, points: np.ndarray) -> pa.RecordBatch:
    shard_ids, shard_points = zip(*tree.route(points))
    parts = [
        part
        for primaries_and_replicas in shard_points
        for part in primaries_and_replicas
    ]
    sizes = [len(part) for part in parts]
    return pa.record_batch(
        {
            "half": np.full(sum(sizes), tree.half),
            "shard": np.repeat(np.repeat(shard_ids, 2), sizes),
            "home": np.repeat(np.tile([True, False], len(shard_ids)), sizes),
            "fingerprint": np.concatenate(parts).view(np.int64),
        }
    )


def _spanning_edges(points: np.ndarray, pairs: PairBlocks) -> PairBlocks:
    """Reduce the pairs to a spanning forest with union-find, emitting at most one edge per point."""
    points = np.sort(points)
    parent = np.arange(len(points))
    for block in pairs:
        a, b = parent[np.searchsorted(points, block)]
        while (a != b).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            a, b = parent[a], parent[b]
    is_child = parent != np.arange(len(points))
    yield np.stack([points[is_child], points[parent[is_child]]])

"""Mix sources to target weights using replication and Pareto order sampling.

Each source is assigned a target word count and replicated in full as many times as fit within it.
The remainder is sampled: each document has an inclusion probability and is ranked by the odds of a
random number divided by the odds of that probability (Rosén, "On sampling with
probability proportional to size", 1997). Documents are selected in rank order. The sample size is
fixed in words, so a source deviates from its target by at most half a document.

Only DataFrame operations are used. Only sizes and ranks are sorted, with range partitioning to
split up large sources, and neither sources nor documents are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from geopanel.functions.columns import named_exprs
from geopanel.llm.expressions import WORD_PATTERN, document_key, null_to_empty
from geopanel.llm.partitioning import hash_fraction, broadcast_or_salted_join
from geopanel.operators.running import partition_by_range, with_preceding
from geopanel.session import materialize, repartition_for_parsing


@dataclass(frozen=True)
class MixConfig:
    """Sampling parameters and input column names for source mixing.

    Attributes:
        total_share: Target output size as a multiple of the total input word count.
        max_copies: Maximum copies of a document. A source's target is capped at this multiple of
            its size, and the excess is redistributed to the other sources by weight.
        length_bias: Exponent applied to document size in the inclusion probability, which is
            capped at 1. Use 0 for uniform sampling and 1 for sampling proportional to size.
        seed: Random seed. The same seed gives the same mix regardless of partitioning.
    """

    total_share: float = 1.5
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``weights`` has the columns ``source`` and ``weight``. Weights for the same source are summed,
    and a source with no positive, finite weight has a target of 0. Null is a valid source.

    Null or empty text has size 0 and is included only in full copies of its source. Long texts are
    not truncated. Rows with tied ranks, including duplicates, are selected or skipped together.
    Ids may be null. Empty input gives empty output, and other columns are ignored.
    """
    doc_sizes = _compute_sizes(docs, config)
    return _with_copies(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, config), config
    ).select(
        col("id").alias(config.id_column),
        *("size", "source_size", "target", "copies"),
        *named_exprs(taken="size * copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, by the count that `allocate_copies` assigns.

    The count depends only on the row and a few per-source values, so the join does not shuffle
    text unless there are too many sources to broadcast.
    """
    plan = _build_sampling_plan(_compute_sizes(docs, config), weights, config)
    sized_docs = docs.select(struct("*").alias("row"), *_size_columns(config))
    replicated = _with_copies(sized_docs, plan, config).selectExpr(
        "row", "explode(array_repeat(0, copies))"
    )
    return replicated.select("row.*")


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], config: MixConfig = MixConfig()
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in ascending order, nulls last."""
    sources = materialize(
        docs.select(col(config.source_column).alias("source")).distinct()
    )
    partitioned = partition_by_range(sources, asc_nulls_last("source"))
    numbered = with_preceding(
        partitioned, [], ["source NULLS LAST"], place=("sum", "1")
    )
    weight = lit([float(value) for value in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _source_key(column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(column).alias("name")).alias("source")


def _size_columns(config: MixConfig) -> list[Column]:
    seeded_key = struct(
        lit(config.seed), document_key(config.id_column, config.text_column)
    )
    return [
        col(config.id_column).alias("id"),
        _source_key(config.source_column),
        regexp_count(null_to_empty(config.text_column), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        hash_fraction(seeded_key).alias("draw"),
    ]


def _compute_sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    return materialize(repartition_for_parsing(docs).select(*_size_columns(config)))


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, ``whole`` copies, ``level`` and rank ``cutoff``."""
    words_by_size = materialize(
        doc_sizes.groupBy("source", "size").agg(*named_exprs(words="sum(size)"))
    )
    sources = materialize(_compute_targets(words_by_size, weights, config))

    # Scale inclusion probabilities so the expected sample size equals the source's remainder.
    size_groups = words_by_size.join(sources, "source").select(
        "source",
        *named_exprs(capacity="words", budget="rest"),
        (col("words") * F.pow("size", config.length_bias)).alias("weight"),
    )
    # Cast to single precision to mask rounding differences caused by summation order.
    levels = _compute_water_fill_level(size_groups, "source").selectExpr(
        "source", "float(level) AS level"
    )
    sources = materialize(sources.join(levels, "source", "left"))

    ranked = (
        broadcast_or_salted_join(doc_sizes, sources, "source", "draw")
        .filter("size > 0 AND rest > 0")
        .groupBy("source", "rest", _pareto_rank(config).alias("rank"))
        .agg(*named_exprs(words="sum(size)"))
    )
    partitioned = partition_by_range(ranked, "source", "rank")
    cutoffs = (
        with_preceding(partitioned, ["source"], ["rank"], ahead=("sum", "words"))
        .filter("ahead + words / 2 <= rest")
        .groupBy("source")
        .agg(*named_exprs(cutoff="max(rank)"))
    )
    return materialize(sources.join(cutoffs, "source", "left"))


def _compute_targets(
    words_by_size: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, as ``whole`` copies plus remaining words (``rest``)."""
    valid_weights = (
        weights.select(_source_key("source"), col("weight").cast("double"))
        .filter("weight > 0 AND weight < double('inf')")
        .groupBy("source")
        .agg(*named_exprs(weight="sum(weight)"))
    )
    sizes = words_by_size.groupBy("source").agg(*named_exprs(source_size="sum(words)"))
    sources = materialize(
        sizes.join(valid_weights, "source", "left").fillna({"weight": 0.0})
    )
    total_words = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]

    capacity = col("source_size") * config.max_copies
    capacities = sources.select(
        capacity.alias("capacity"),
        "weight",
        lit(float(config.total_share * total_words)).alias("budget"),
    )
    level = (
        _compute_water_fill_level(capacities, "budget")
        .selectExpr("coalesce(max(level), 0)")
        .first()[0]
    )
    return (
        sources.withColumn("target", least(capacity, col("weight") * level))
        .withColumn("whole", expr("int(coalesce(try_divide(target, source_size), 0))"))
        .withColumn("rest", expr("target - whole * source_size"))
        .drop("weight")
    )


def _compute_water_fill_level(capacities: DataFrame, key: str) -> DataFrame:
    """Find the ``level`` per key at which ``min(capacity, level * weight)`` sums to ``budget``.

    Rows saturate in order of capacity / weight. Assuming that exactly the rows preceding a given
    row are saturated gives a lower bound on the level, and the largest such bound is exact.
    """
    ratios = capacities.filter("weight > 0 AND capacity > 0").selectExpr(
        "*", "capacity / weight AS full"
    )
    partitioned = partition_by_range(ratios, key, "full")
    totals = partitioned.groupBy(key).agg(*named_exprs(all_weight="sum(weight)"))
    prefix_sums = with_preceding(
        partitioned,
        [key],
        ["full"],
        spent=("sum", "capacity"),
        served=("sum", "weight"),
    )
    return (
        prefix_sums.join(totals, key)
        .groupBy(key)
        .agg(
            *named_exprs(
                level="max((budget - spent) / greatest(all_weight - served, weight))"
            )
        )
    )


def _pareto_rank(config: MixConfig) -> Column:
    """Return random odds divided by inclusion odds: 0 if always included, null if never."""
    inclusion_prob = when(
        col("size") > 0, col("level") * F.pow("size", config.length_bias)
    )
    exclusion_prob = greatest(1 - inclusion_prob, lit(0.0))
    return try_divide(col("draw") * exclusion_prob, (1 - col("draw")) * inclusion_prob)


def _with_copies(df: DataFrame, plan: DataFrame, config: MixConfig) -> DataFrame:
    extra_copy = when(_pareto_rank(config) <= col("cutoff"), 1).otherwise(0)
    joined = broadcast_or_salted_join(df, plan, "source", "draw")
    return joined.withColumn("copies", col("whole") + extra_copy)

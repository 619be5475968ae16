"""Train a toxicity classifier with positive-unlabelled (PU) learning.

Moderation confirms toxic texts but rarely clean ones. Given the class prior p (the toxic fraction
of all text), the risk on clean text can still be estimated: it is the negative-class loss on
unlabelled text minus p times the negative-class loss on toxic text. A flexible model overfits by
driving this estimate below zero, so training switches to gradient ascent on it whenever it is
negative (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk
estimator", NeurIPS 2017).

Spark samples the texts and selects the words and stems that are most enriched among the toxic ones.
NumPy fits their weights, and scoring is a single pass over whole texts, with no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    ln,
    split,
    transform,
    xxhash64,
)

from geopanel.functions.columns import named_exprs
from geopanel.llm.expressions import bind, null_to_empty
from geopanel.llm.partitioning import bounded_sample, hash_fraction, hash_sample
from geopanel.llm.word_features import count_known_features, extract_word_features
from geopanel.session import (
    materialize,
    repartition_for_parsing,
    get_shuffle_partition_count,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

THRESHOLD = 0.5

# The log odds of a text with no in-vocabulary features.
_BIAS = -5.0
_MOMENTUM, _RATE = 0.9, 10.0
_SHINGLE_WORDS = 5
_VOTES_PER_USE = 256
_MAX_USES = 6
_SHORT_TEXT_FEATURES = 500
# A feature found in only one of several toxic texts may reflect its topic rather than toxicity.
_MIN_SUPPORT = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. The driver collects at most texts x features counts.

    Attributes:
        max_labelled: Maximum number of labels, or confirmed toxic texts, to sample.
        max_unlabelled: Maximum number of unlabelled texts to sample.
        max_features: Maximum number of words and stems in the vocabulary.
        min_evidence: Minimum G statistic for a feature to count as enriched.
        steps: Number of gradient descent steps.
    """

    max_labelled: int = 40_000
    max_unlabelled: int = 20_000
    max_features: int = 2_048
    min_evidence: float = 10.0
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over a sorted vocabulary of word and stem hashes.

    Weights are non-negative, so padding a toxic passage with harmless text cannot lower its score.
    """

    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score a whole text from 0 to 1. Null and empty texts get the minimum score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, features, counts = count_known_features(texts, self.vocabulary)
            return pa.array(
                _compute_scores(
                    rows, self.weights[features] * _saturate(counts), len(texts)
                )
            )

        return arrow_udf(score_batch, "double")(null_to_empty(text).cast("binary"))


def train(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on confirmed toxic texts and unlabelled texts whose toxic fraction is ``prior``.

    Only the text column is read, and null is treated as empty. Duplicates and most near-duplicates
    count once, including in the prior. If either table is empty or the prior is 0, the model is
    empty and gives every text the minimum score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share, from 0 to 1")
    toxic_sample = _sample_texts(toxic, text_column, config.max_labelled).withColumn(
        "toxic", lit(True)
    )
    unlabelled_sample = _sample_texts(unlabelled, text_column, config.max_unlabelled)
    sample = toxic_sample.union(unlabelled_sample.withColumn("toxic", lit(False)))
    class_counts = sample.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first()
    if not (all(class_counts) and prior):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0))
    vocabulary = _select_enriched_features(sample, *class_counts, config)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, *flat_arrays = count_known_features(batch["text"], vocabulary).astype(
                np.int32
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
            ]
            names = ["toxic", "draw", "features", "counts"]
            yield pa.record_batch([batch["toxic"], batch["draw"], *list_arrays], names)

    schema = "toxic boolean, draw double, features array<int>, counts array<int>"
    examples = sample.mapInArrow(count_features, schema).toArrow()
    sorted_examples = examples.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    weights = _minimise_risk(sorted_examples, len(vocabulary), prior, config.steps)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0])


def train_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Run `train` on a corpus in which a random subset is labelled 1 (toxic) or 0.

    Documents labelled 1 are the positives and the whole corpus is the unlabelled set; 0 labels are
    only used to estimate the prior. Null labels and labels with no matching document are ignored.
    If an id has several labels, the highest is used.
    """
    deduplicated_labels = materialize(
        labels.select(
            col(id_column).alias("id"), (col(label_column) == 1).alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(*named_exprs(toxic="max(toxic)"))
    )
    sampled_labels = bounded_sample(
        deduplicated_labels, config.max_labelled, deduplicated_labels.count(), "id"
    )
    texts = repartition_for_parsing(
        docs.select(
            col(id_column).alias("id"), null_to_empty(text_column).alias("text")
        )
    )
    labelled = materialize(
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("toxic", _minhash("text"))
        .agg(*named_exprs(text="min(if(toxic, text, NULL))"))
        .select("toxic", "text")
    )
    prior = labelled.selectExpr("coalesce(avg(int(toxic)), 0)").first()[0]
    unlabelled = docs.select(col(text_column).alias("text"))
    return train(labelled.filter("toxic"), unlabelled, prior, config)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least `THRESHOLD`, else 0.

    Both depend only on the text, so every row is scored, including duplicates and rows with nulls.
    Empty input produces empty output.
    """
    scored = repartition_for_parsing(docs).withColumn("score", model.score(text_column))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below `THRESHOLD`, unchanged."""
    return docs.filter(model.score(text_column) < THRESHOLD)


def _minhash(text_column: str) -> Column:
    """Return the minimum hash of a text's shingles, which near-duplicates usually share."""

    def min_shingle_hash(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            return xxhash64(
                first_word, *(get(words, index + n) for n in range(1, _SHINGLE_WORDS))
            )

        first_words = F.slice(
            words, 1, greatest(F.size(words) - _SHINGLE_WORDS + 1, lit(1))
        )
        return array_min(transform(first_words, hash_shingle))

    return bind(split(text_column, " "), min_shingle_hash).alias("family")


def _sample_texts(docs: DataFrame, text_column: str, size: int) -> DataFrame:
    """Sample up to ``size`` MinHash-deduplicated texts as bytes, with sampling key ``draw``."""
    texts = docs.select(null_to_empty(text_column).alias("text"))
    sample = materialize(
        repartition_for_parsing(hash_sample(texts, size, docs.count(), "text"))
        .groupBy(_minhash("text"))
        .agg(F.min("text").alias("text"))
        .select(hash_fraction("text").alias("draw"), col("text").cast("binary"))
        .repartition(
            min(get_shuffle_partition_count(docs.sparkSession), size // 1000 + 1)
        )
    )
    cutoff = (
        sample.select("draw").orderBy("draw").limit(size).agg(F.max("draw")).first()[0]
    )
    return sample.filter(col("draw") <= cutoff)


def _select_enriched_features(
    sample: DataFrame, num_toxic: int, num_unlabelled: int, config: TrainingConfig
) -> np.ndarray:
    """Return the sorted hashes of the features most enriched in toxic texts, by G statistic."""
    toxic_fraction = num_toxic / (num_toxic + num_unlabelled)
    hits, others = col("hits"), col("others")
    g_statistic = 2 * (
        hits * ln(hits / (hits + others) / toxic_fraction)
        + coalesce(
            others * ln(others / (hits + others) / (1 - toxic_fraction)), lit(0.0)
        )
    )
    aggregations = named_exprs(
        hits=f"sum(if(toxic, votes_sum, 0)) / {_VOTES_PER_USE}",
        others=f"sum(if(toxic, 0, votes_sum)) / {_VOTES_PER_USE}",
        witnesses="sum(if(toxic, votes_count, 0))",
    )
    top_features = (
        sample.mapInArrow(
            _count_feature_votes,
            "feature long, toxic boolean, votes_sum long, votes_count long",
        )
        .groupBy("feature")
        .agg(*aggregations)
        .filter(col("witnesses") >= min(num_toxic, _MIN_SUPPORT))
        .filter(
            (hits > toxic_fraction * (hits + others))
            & (g_statistic >= config.min_evidence)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(config.max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _count_feature_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted term counts (votes) and document counts per feature and label.

    Abusive text is repetitive, so a feature's first few occurrences in a text all count. Long texts
    contain many features by chance, so they are down-weighted. Votes are integers, so their sum
    does not depend on aggregation order.
    """
    for batch in batches:
        for rows, hashes in extract_word_features(batch["text"]):
            occurrences = pa.table({"feature": hashes, "row": rows})
            term_counts = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([("row", "count")])
            text_indices = term_counts["row"].to_numpy()
            counts = term_counts["row_count"].to_numpy()
            length_weights = np.sqrt(
                np.minimum(_SHORT_TEXT_FEATURES / np.bincount(rows)[text_indices], 1)
            )
            votes = np.ceil(
                _VOTES_PER_USE * length_weights * np.minimum(counts, _MAX_USES)
            ).astype(np.int64)
            columns = {
                "feature": term_counts["feature"],
                "toxic": batch["toxic"].take(text_indices),
                "votes": votes,
            }
            grouped = pa.table(columns).group_by(
                ["feature", "toxic"], use_threads=False
            )
            yield from grouped.aggregate(
                [("votes", "sum"), ("votes", "count")]
            ).to_batches()


def _minimise_risk(
    examples: pa.Table, num_features: int, prior: float, steps: int
) -> np.ndarray:
    """Fit weights by projected gradient descent on the non-negative PU risk with sigmoid loss."""
    is_toxic = examples["toxic"].to_numpy()
    feature_lists, counts = (
        examples[name].combine_chunks() for name in ("features", "counts")
    )
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    values = _saturate(counts.flatten().to_numpy())
    # Per-example coefficients in the positive (toxic) risk and the estimated negative (clean) risk.
    positive_coefs = is_toxic * prior / is_toxic.sum()
    negative_coefs = ~is_toxic / (~is_toxic).sum() - positive_coefs

    weights = np.zeros(num_features)
    velocity = np.zeros(num_features)
    for _ in range(steps):
        scores = _compute_scores(rows, weights[features] * values, len(is_toxic))
        is_overfitting = negative_coefs @ scores < 0
        logit_grads = (
            (-negative_coefs if is_overfitting else negative_coefs - positive_coefs)
            * scores
            * (1 - scores)
        )
        gradient = np.bincount(features, logit_grads[rows] * values, num_features)
        velocity = _MOMENTUM * velocity - _RATE / prior * gradient
        weights = np.maximum(weights + velocity, 0)
    return weights


def _saturate(counts: np.ndarray) -> np.ndarray:
    """Apply term frequency saturation: a count of 1 maps to 1, and larger counts approach 2."""
    return 2 - 1 / counts


def _compute_scores(
    rows: np.ndarray, contributions: np.ndarray, num_texts: int
) -> np.ndarray:
    return 1 / (1 + np.exp(-_BIAS - np.bincount(rows, contributions, num_texts)))

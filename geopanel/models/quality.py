"""Metrics for evaluating models on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.sources.store import Store

_LOG = logging.getLogger(__name__)
_ROC_STEPS = 10_000


def poisson_deviance(actual: str, predicted: str) -> str:
    """Return a SQL expression for the Poisson deviance of one observation."""
    log_term = f"if({actual} > 0, {actual} * ln({actual} / {predicted}), 0)"
    return f"2 * ({log_term} - {actual} + {predicted})"


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC from the ``label`` and ``probability`` columns.

    Probabilities in the same 0.0001-wide bucket tie and count half. Returns None if a class is absent.
    """
    buckets = scored.groupBy(
        *named_exprs(step=f"floor(probability * {_ROC_STEPS})")
    ).agg(*named_exprs(positives="count_if(label)", negatives="count_if(NOT label)"))
    concordant_pairs = positives = negatives = 0
    for bucket in sorted(buckets.collect()):
        concordant_pairs += bucket.positives * (negatives + bucket.negatives / 2)
        positives = positives + bucket.positives
        negatives = negatives + bucket.negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def report_metrics(store: Store, metrics: Mapping[str, float | None]) -> None:
    """Log held-out metrics and save them in the model store's ``quality`` note."""
    _LOG.info("held-out quality of the model in %s: %s", store.path, dict(metrics))
    store.commit(notes={"quality": dict(metrics)})

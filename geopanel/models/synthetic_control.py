"""Estimate each filming spell's effect against a synthetic control of unfilmed blocks in its district.

The control has non-negative weights that sum to 1 and an intercept for the block's own level (Abadie,
Diamond and Hainmueller, 2010; Doudchenko and Imbens, 2016). It is fitted on the block's non-filming
days before the spell, then projected over the spell. The donor pool is every block in the district
that is not filmed during the spell; a donor's other filming days are imputed with its baseline.
Spillover to unfilmed neighbours biases the effects slightly downwards.

Large districts are partitioned into shards. In each iteration, every shard optimizes each spell's
weights using its own donors and the best fit is kept, until no shard improves by more than a tolerance.
A control never has more donors than days, so task size is bounded. Total work is O(spells * donors).
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import skew_join
from geopanel.plans.blocks import BLOCK
from geopanel.plans.trends import build_block_series
from geopanel.session import fan_out, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCKS_PER_TASK = 1000
MIN_HISTORY_DAYS = 7
# A fit has converged once an iteration cuts its error by less than this fraction of the block's variance.
TOLERANCE = 1e-3

_DISTRICT_KEY = ["boro", "boro_cd"]
_TASK_KEY = [*_DISTRICT_KEY, "lane", "shard"]
_EPSILON = 1e-9
_UNFITTED_DEFAULTS = {
    "donors": "cast(array() AS array<bigint>)",
    "weights": "cast(array() AS array<double>)",
    "donor_counts": "cast(array() AS array<double>)",
    "error": "double(NULL)",
    "synthetic_cases": "double(NULL)",
    "improved": "false",
}


def estimate_spell_effects(
    panel: DataFrame, blocks_per_task: int = BLOCKS_PER_TASK
) -> DataFrame:
    """Return one row per filming spell, with its ``cases``, ``synthetic_cases`` and their difference.

    ``history_rmse`` is the daily pre-treatment error of the control built from the ``donors``.
    Estimates are null for spells with too few prior non-filming days or no eligible donor.
    """
    series = materialize(build_block_series(panel))
    shard_aggs = named_exprs(shards=f"ceil(count(*) / {int(blocks_per_task)})")
    shard_counts = series.groupBy(*_DISTRICT_KEY).agg(*shard_aggs)
    blocks = skew_join(series, shard_counts, _DISTRICT_KEY).select(
        *_DISTRICT_KEY,
        "block",
        "shards",
        *named_exprs(
            origin="days[0].date",
            filmed="transform(days, day -> day.permits > 0)",
            counts="days.cases_311",
            quiet_counts="transform(days, day -> if(day.permits > 0, baseline, day.cases_311))",
        ),
    )
    needs_refinement = "improved AND shards > 1"
    spells = results = materialize(_refine_donor_weights(_find_spells(blocks), blocks))
    while not spells.where(needs_refinement).isEmpty():
        spells = materialize(
            _refine_donor_weights(spells.where(needs_refinement), blocks)
        )
        results = results.where(f"NOT ({needs_refinement})").union(spells)
    return results.selectExpr(
        *BLOCK,
        "boro_cd",
        "date_add(origin, first) AS first_date",
        "date_add(origin, int(first + days - 1)) AS last_date",
        "days",
        "cases",
        "synthetic_cases",
        "cases - synthetic_cases AS effect",
        "history_days",
        "sqrt(error) AS history_rmse",
        "size(donors) AS donors",
    )


def _find_spells(blocks: DataFrame) -> DataFrame:
    """Return one unfitted row per run of consecutive filming days, starting at day index ``first``."""
    remaining_flags = "slice(filmed, first + 1, size(filmed)) || array(false)"
    return (
        blocks.selectExpr("*", "posexplode(filmed) AS (first, is_filmed)")
        .where("is_filmed AND NOT get(filmed, first - 1) <=> true")
        .selectExpr(
            "*",
            f"array_position({remaining_flags}, false) - 1 AS days",
            "aggregate(slice(counts, first + 1, int(days)), 0L, (total, n) -> total + n) AS cases",
            "size(array_remove(slice(filmed, 1, first), true)) AS history_days",
        )
        .select("*", *named_exprs(**_UNFITTED_DEFAULTS))
        .drop("is_filmed", "quiet_counts")
    )


def _refine_donor_weights(spells: DataFrame, blocks: DataFrame) -> DataFrame:
    """Refit each spell against every donor shard in its district and keep the lowest-error fit."""
    block_shard = "pmod(xxhash64(block), shards)"
    all_shards = "explode(sequence(0L, shards - 1))"
    replicated_spells = spells.select(
        "*", *named_exprs(lane=block_shard, shard=all_shards)
    )
    # Both sides of the cogroup may share lineage, so re-alias these columns to avoid ambiguity.
    donors = blocks.select(
        *named_exprs(
            **{
                name: name
                for name in (*_DISTRICT_KEY, "block", "filmed", "quiet_counts")
            }
        ),
        *named_exprs(lane=all_shards, shard=block_shard),
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in spells.dtypes)
    cogrouped = (
        fan_out(replicated_spells, *_TASK_KEY)
        .groupBy(*_TASK_KEY)
        .cogroup(fan_out(donors, *_TASK_KEY).groupBy(*_TASK_KEY))
    )
    sort_key = "struct(error IS NULL, round(error, 9), size(donors), donors)"
    return (
        cogrouped.applyInPandas(_fit_shard, schema)
        .groupBy(*BLOCK, "first")
        .agg(
            *named_exprs(
                best=f"min_by(struct({', '.join(spells.columns)}), {sort_key})"
            )
        )
        .select("best.*")
    )


def _fit_shard(spells: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """Refit each spell's weights over its current donors and the eligible blocks of one shard."""
    fits = spells.drop(columns=["lane", "shard"]).assign(improved=False)
    if fits.empty or shard.empty:
        return fits
    shard = shard.sort_values("block")
    block_ids, filmed, counts = (
        np.stack(shard[name]) for name in ("block", "filmed", "quiet_counts")
    )

    def refit_spell(spell: dict) -> dict:
        treatment_period = slice(spell["first"], spell["first"] + spell["days"])
        eligible = ~filmed[:, treatment_period].any(axis=1)
        if spell["history_days"] < MIN_HISTORY_DAYS or not eligible.any():
            return spell
        pre_period = np.flatnonzero(~spell["filmed"][: spell["first"]])
        current_donor_counts = spell["donor_counts"].reshape(-1, filmed.shape[1])
        candidates = np.vstack([current_donor_counts, counts[eligible]])
        gaps = candidates[:, pre_period] - spell["counts"][pre_period]
        active_set, weights = find_min_norm_weights(
            gaps - gaps.mean(axis=1, keepdims=True), spell["weights"]
        )
        residuals = weights @ gaps[active_set]
        synthetic_series = weights @ candidates[active_set]
        min_improvement = TOLERANCE * spell["counts"][pre_period].var() + _EPSILON
        return spell | {
            "donors": np.concatenate([spell["donors"], block_ids[eligible]])[
                active_set
            ],
            "weights": weights,
            "donor_counts": (
                candidates[active_set].ravel() if spell["shards"] > 1 else np.empty(0)
            ),
            "error": residuals.var(),
            "synthetic_cases": max(
                (synthetic_series[treatment_period] - residuals.mean()).sum(), 0.0
            ),
            "improved": not spell["error"] - residuals.var() <= min_improvement,
        }

    return pd.DataFrame(map(refit_spell, fits.to_dict("records")))


def find_min_norm_weights(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the minimum-norm convex combination (Wolfe, 1976).

    Warm-starts from ``weights`` on the leading points, or from the point nearest the origin if empty.
    Each iteration adds the best descent point to the active set and drops those no longer needed.
    """
    squared_norms = (points * points).sum(axis=1)
    active_set = np.arange(len(weights))
    if not len(weights):
        active_set = squared_norms.argmin(keepdims=True)
        weights = np.ones(1)
    prev_objective = np.inf
    while True:
        current_point = weights @ points[active_set]
        dot_products = points @ current_point
        objective = current_point @ current_point
        best = dot_products.argmin()
        if (
            objective - dot_products[best] <= _EPSILON * (1 + squared_norms[best])
            or objective >= prev_objective
        ):
            return active_set, weights
        active_set = np.append(active_set, best)
        weights = np.append(weights, 0.0)
        prev_objective = objective
        while True:
            gram = (points[active_set] @ points[active_set].T + 1) * (
                1 + 1e-13 * np.eye(len(active_set))
            )
            affine_weights = np.linalg.solve(gram, np.ones(len(active_set)))
            affine_weights /= affine_weights.sum()
            if affine_weights.min() > 0:
                break
            step_limits = np.where(
                affine_weights <= 0,
                weights / np.maximum(weights - affine_weights, _EPSILON**2),
                np.inf,
            )
            weights = np.delete(
                weights + step_limits.min() * (affine_weights - weights),
                step_limits.argmin(),
            )
            active_set = np.delete(active_set, step_limits.argmin())
        weights = affine_weights

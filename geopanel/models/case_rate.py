"""Expected complaint counts per block and day, and the district forecast derived from them.

    expected = the block's baseline rate on that weekday + extra(permitted segments nearby)

The baseline (quiet) rate is the rate on days without filming. Filming adds about the same number of
complaints regardless of the baseline, so its effect is additive, not multiplicative. A block's rate
and weekly seasonality are both shrunk towards citywide priors, less so as its complaints accumulate.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from geopanel.functions.clock import date_literal
from geopanel.functions.columns import (
    array_literal,
    double_literal,
    named_exprs,
    stable_sum,
)
from geopanel.models import quality
from geopanel.plans.blocks import BLOCK
from geopanel.session import materialize
from geopanel.sources.store import Store

# Prior for a block's rate: a pseudo-count of half a complaint over one day.
_PRIOR_CASES, _PRIOR_DAYS = 0.5, 1.0
# A block's own weekday pattern gets 50% weight at this many independent complaints on that weekday.
_WEEKDAY_PRIOR_CASES = 150.0
# Filming days have higher variance, so they are downweighted when estimating the baseline rate.
_FILMING_DAY_WEIGHT = 0.3
# Bucket doses as 1, 2, 3-4, 5-8 and so on, with one estimate per band; non-filming days are band 0.
_DOSE_BAND_EXPR = "if(permits = 0, 0, int(ceil(log2(permits))) + 1)"
_BLOCK_WINDOW = "OVER (PARTITION BY boro, block)"


@dataclass(frozen=True)
class CaseRateModel:
    """Baseline ``rates`` per block and weekday (Monday first), plus additive ``extras`` per dose band."""

    rates: DataFrame
    extras: list[float]

    @classmethod
    def fit(
        cls, panel: DataFrame, until: date, half_life_days: float = 90
    ) -> CaseRateModel:
        """Fit on the panel through ``until``, with exponentially decaying weights for older days."""
        # Weights are multiples of 1/4096, so their sums are exact in any order.
        half_lives = (
            f"datediff({date_literal(until)}, date) / {double_literal(half_life_days)}"
        )
        cases, days = (
            f"sum(if(band = 0, {column}, 0)) {_BLOCK_WINDOW}"
            for column in ("cases", "days")
        )
        block_stats = materialize(
            panel.filter(f"date <= {date_literal(until)}")
            .selectExpr("*", f"ceil(4096 * power(0.5, {half_lives})) / 4096 AS weight")
            .groupBy(
                *BLOCK, *named_exprs(weekday="weekday(date)", band=_DOSE_BAND_EXPR)
            )
            .agg(
                *named_exprs(
                    days="sum(weight)",
                    cases="sum(weight * cases_311)",
                    squares="sum(weight * cases_311 * cases_311)",
                )
            )
            .selectExpr(
                "*",
                f"{_smoothed_rate(cases, days)} AS quiet_rate",
                f"{days} AS quiet_days",
            )
        )
        weekday_factors, dose_effects = _fit_citywide_effects(block_stats)
        return cls(
            _fit_weekday_rates(block_stats, weekday_factors, dose_effects), dose_effects
        )

    @classmethod
    def load(cls, store: Store) -> CaseRateModel:
        """Load a model written by `save`."""
        return cls(store.read("rates"), store.note("extras"))

    def save(self, store: Store) -> None:
        """Save the model for later scoring."""
        store.commit(replace={"rates": self.rates}, notes={"extras": self.extras})

    def predict(self, block_days: DataFrame) -> DataFrame:
        """Add ``predicted`` given each row's ``permits``, and ``predicted_quiet`` assuming no permits."""
        baseline = f"coalesce(rates[weekday(date)], {double_literal(_PRIOR_CASES / _PRIOR_DAYS)})"
        prediction_cols = named_exprs(
            predicted=f"{baseline} + {_element_at_clamped(self.extras, _DOSE_BAND_EXPR)}",
            predicted_quiet=baseline,
        )
        return block_days.join(self.rates, BLOCK, "left").select(
            *block_days.columns, *prediction_cols
        )


def score_held_out(panel: DataFrame, store: Store, until: date) -> DataFrame:
    """Fit and save a model, score the days after ``until`` and report their Poisson deviance.

    The baseline model predicts (complaints + 1) / (days + 1) per block from the training period.
    """
    panel = materialize(panel)
    is_held_out = f"date > {date_literal(until)}"
    CaseRateModel.fit(panel, until).save(store)
    scored = CaseRateModel.load(store).predict(
        panel.filter(is_held_out).drop("boro_cd")
    )

    baseline_aggs = named_exprs(plain="(sum(cases_311) + 1) / (count(*) + 1)")
    metrics = scored.join(
        panel.filter(f"NOT {is_held_out}").groupBy(*BLOCK).agg(*baseline_aggs), BLOCK
    ).agg(
        *named_exprs(
            rows="count(*)",
            deviance=f"avg({quality.poisson_deviance('cases_311', 'predicted')})",
            baseline_deviance=f"avg({quality.poisson_deviance('cases_311', 'plain')})",
        )
    )
    quality.report_metrics(store, metrics.first().asDict())
    return scored


def forecast_districts(panel: DataFrame, store: Store, until: date) -> DataFrame:
    """Forecast daily district totals after ``until`` by summing block-level predictions.

    District totals are more stable than single blocks, so the fit uses a shorter half-life.
    The reported error is compared with a seasonal naive baseline that repeats the last known week.
    """
    panel = materialize(panel)
    cutoff = date_literal(until)
    CaseRateModel.fit(panel, until, half_life_days=28).save(store)
    recent = panel.filter(f"date > {date_literal(until - timedelta(days=7))}")
    weekday_window = "OVER (PARTITION BY boro_cd, weekday(date))"
    totals = materialize(
        CaseRateModel.load(store)
        .predict(recent)
        .groupBy("boro_cd", "date")
        .agg(*named_exprs(actual="sum(cases_311)", forecast=stable_sum("predicted")))
        .selectExpr(
            "*", f"max(if(date <= {cutoff}, actual, NULL)) {weekday_window} AS repeated"
        )
        .filter(f"date > {cutoff}")
    )
    metric_aggs = named_exprs(
        rows="count(*)",
        absolute_error="avg(abs(actual - forecast))",
        baseline_absolute_error="avg(abs(actual - repeated))",
    )
    quality.report_metrics(store, totals.agg(*metric_aggs).first().asDict())
    return totals.drop("repeated")


def _fit_citywide_effects(block_stats: DataFrame) -> tuple[list[float], list[float]]:
    """Estimate the seven citywide weekday factors and the extra daily complaints per dose band.

    High-rate blocks are downweighted so that one persistent caller cannot dominate either estimate.
    Blocks with too few non-filming days for a reliable baseline are also downweighted. At most one
    row per weekday and band is collected to the driver, a few hundred in total.
    """
    value_exprs = {"days": "days", "cases": "cases", "usual": "days * quiet_rate"}
    block_weight = "quiet_days / (quiet_days + 7) / power(1 + quiet_rate, 2)"
    weighted_sums = {
        name: stable_sum(f"{value} * {block_weight}")
        for name, value in value_exprs.items()
    }
    totals = sorted(
        block_stats.groupBy("band", "weekday")
        .agg(*named_exprs(**weighted_sums))
        .collect()
    )

    weekday_factors = [1.0] * 7
    for total in (total for total in totals if total.band == 0):
        weekday_factors[total.weekday] = (total.cases + 1) / (total.usual + 1)
    dose_effects = [0.0]
    for band in range(1, max((total.band for total in totals), default=0) + 1):
        band_totals = [total for total in totals if total.band == band]
        excess = sum(
            total.cases - total.usual * weekday_factors[total.weekday]
            for total in band_totals
        )
        # One pseudo-observation at the previous band's effect shrinks sparse bands towards it.
        dose_effects.append(
            max(
                (excess + dose_effects[-1])
                / (sum(total.days for total in band_totals) + 1),
                0.0,
            )
        )
    return weekday_factors, dose_effects


def _fit_weekday_rates(
    block_stats: DataFrame, weekday_factors: list[float], dose_effects: list[float]
) -> DataFrame:
    weight = f"if(band = 0, 1, {double_literal(_FILMING_DAY_WEIGHT)})"
    # Overdispersed counts, from bursts or from many copies of a feature, are weaker evidence.
    dispersion = (
        f"greatest(try_divide({stable_sum('scatter')}, {stable_sum('counted')}), 1)"
    )
    day_stats = "by_day[day]"
    prior_cases = f"{double_literal(_WEEKDAY_PRIOR_CASES)} * clumping"
    adjustment = f"(greatest({day_stats}.cases, 0) + {prior_cases}) / (level * {day_stats}.days + {prior_cases})"
    rate = f"level * factor * coalesce({adjustment}, 1)"
    rates = f"transform({array_literal(weekday_factors)}, (factor, day) -> {rate})"
    return (
        block_stats.groupBy(*BLOCK, "weekday")
        .agg(
            *named_exprs(
                cases=stable_sum(
                    f"{weight} * (cases - days * {_element_at_clamped(dose_effects, 'band')})"
                ),
                days=stable_sum(
                    f"{weight} * days * {_element_at_clamped(weekday_factors, 'weekday')}"
                ),
                scatter="sum(if(band = 0, squares - cases * cases / days, 0))",
                counted="sum(if(band = 0, cases, 0))",
            )
        )
        .groupBy(*BLOCK)
        .agg(
            *named_exprs(
                level=_smoothed_rate(stable_sum("cases"), stable_sum("days")),
                clumping=dispersion,
                by_day="map_from_entries(collect_list(struct(weekday, struct(cases, days))))",
            )
        )
        .select(*BLOCK, *named_exprs(rates=rates))
    )


def _smoothed_rate(cases: str, days: str) -> str:
    return f"(greatest({cases}, 0) + {double_literal(_PRIOR_CASES)}) / ({days} + {double_literal(_PRIOR_DAYS)})"


def _element_at_clamped(values: list[float], index: str) -> str:
    """Return a SQL expression for ``values[index]``, clamping the index to the last element."""
    return f"{array_literal(values)}[least({index}, {len(values) - 1})]"

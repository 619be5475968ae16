"""Time series analysis of the panel: weekly totals, filming spells, anomalies and event studies.

Each window partition or array holds one block's days or one area's weeks, so its size is bounded
by the length of the study window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geopanel.functions.columns import array_literal, named_exprs
from geopanel.plans.blocks import BLOCK
from geopanel.plans.lift import AREA_LEVEL_EXPR

_BLOCK_DATE_WINDOW = "OVER (PARTITION BY boro, block ORDER BY date)"


def build_block_series(panel: DataFrame) -> DataFrame:
    """Return one row per block, with its sorted panel rows as ``days`` and a non-filming ``baseline``."""
    days = "sort_array(collect_list(struct(date, permits, cases_311)))"
    baseline = "avg(if(permits = 0, cases_311, NULL))"
    return panel.groupBy(*BLOCK, "boro_cd").agg(
        *named_exprs(days=days, baseline=baseline)
    )


def compute_weekly_totals(panel: DataFrame) -> DataFrame:
    """Compute district, borough and city totals per week (from Monday), with week-over-week change."""
    block_weeks = panel.groupBy(
        *BLOCK, "boro_cd", *named_exprs(week_start="trunc(date, 'week')")
    ).agg(
        *named_exprs(
            days="count(*)",
            filmed="count_if(permits > 0)",
            permits="sum(permits)",
            cases="sum(cases_311)",
        )
    )
    totals = {
        "block_days": "sum(days)",
        "filming_days": "sum(filmed)",
        "filmed_blocks": "count_if(filmed > 0)",
        "permits": "sum(permits)",
        "cases_311": "sum(cases)",
    }
    keys = ["week_start", "boro", "boro_cd"]
    previous_cases = (
        "lag(cases_311) OVER (PARTITION BY level, boro, boro_cd ORDER BY week_start)"
    )
    return (
        block_weeks.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*named_exprs(level=AREA_LEVEL_EXPR, **totals))
        .select("level", "boro", "boro_cd", "week_start", *totals)
        .selectExpr("*", f"cases_311 - {previous_cases} AS case_change")
    )


def find_filming_spells(panel: DataFrame) -> DataFrame:
    """Find each block's runs of consecutive filming days, with ``rest_days`` since the previous run."""
    previous_end = "lag(last_date) OVER (PARTITION BY boro, block ORDER BY first_date)"
    return (
        panel.filter("permits > 0")
        .selectExpr("*", f"date_sub(date, row_number() {_BLOCK_DATE_WINDOW}) AS run")
        .groupBy(*BLOCK, "run")
        .agg(
            *named_exprs(
                first_date="min(date)",
                last_date="max(date)",
                days="count(*)",
                cases="sum(cases_311)",
            )
        )
        .selectExpr(
            "*", f"bigint(datediff(first_date, {previous_end}) - 1) AS rest_days"
        )
        .drop("run")
    )


def match_control_days(panel: DataFrame, weeks: int = 2) -> DataFrame:
    """Compare each filming day to its block's non-filming days on that weekday within ``weeks`` weeks."""
    offsets = [7 * week for week in range(-weeks, weeks + 1) if week]
    candidate_days = [f"get(days, place + {offset})" for offset in offsets]
    control_count = " + ".join(
        f"if({day}.permits = 0, 1L, 0L)" for day in candidate_days
    )
    control_cases = " + ".join(
        f"if({day}.permits = 0, {day}.cases_311, 0)" for day in candidate_days
    )
    return (
        _explode_block_series(panel)
        .filter("day.permits > 0")
        .selectExpr(
            *BLOCK,
            "day.*",
            f"{control_count} AS control_days",
            f"try_divide({control_cases}, control_days) AS control_mean",
            "day.cases_311 - control_mean AS deviation",
        )
    )


def compute_event_study(panel: DataFrame, span: int = 7) -> DataFrame:
    """Aggregate complaints from ``span`` days before to ``span`` days after filming starts on a block.

    An onset is a filming day after ``span`` non-filming days, with its full span in the study window.
    """
    no_prior_filming = (
        f"forall(slice(days, place - {span} + 1, {span}), d -> d.permits = 0)"
    )
    event_window = f"slice(days, place - {span} + 1, {2 * span + 1})"
    in_bounds = f"place >= {span} AND place + {span} < size(days)"
    return (
        _explode_block_series(panel)
        .filter(f"if(day.permits > 0 AND {in_bounds}, {no_prior_filming}, false)")
        .selectExpr("boro", f"posexplode({event_window}) AS (i, d)")
        .groupBy("boro", *named_exprs(day_offset=f"i - {span}"))
        .agg(
            *named_exprs(
                onsets="count(*)",
                cases="sum(d.cases_311)",
                mean_cases="sum(d.cases_311) / count(*)",
                filming="count_if(d.permits > 0)",
            )
        )
    )


def compute_placebo_lift(
    panel: DataFrame, shifts: Sequence[int] = (-14, -7, 0, 7, 14)
) -> DataFrame:
    """Compute the lift on non-filming days offset from a filming day; shift 0 is the observed lift.

    If the lift at other shifts is not near 1, shoots coincide with busy periods, and the observed
    lift overstates the causal effect of filming.
    """
    return (
        _explode_block_series(panel)
        .filter("baseline IS NOT NULL AND day.permits > 0")
        .selectExpr("*", f"explode({array_literal(shifts)}) AS shift_days")
        .selectExpr("*", "get(days, place + shift_days) AS moved")
        .filter("shift_days = 0 OR moved.permits = 0")
        .groupBy("boro", "shift_days")
        .agg(
            *named_exprs(
                block_days="count(*)",
                cases="sum(moved.cases_311)",
                expected="sum(baseline)",
            )
        )
        .selectExpr("*", "try_divide(cases, expected) AS lift")
    )


def detect_anomalies(
    panel: DataFrame, lookback_days: int = 28, z_threshold: int = 3, min_cases: int = 3
) -> DataFrame:
    """Find block-days more than ``z_threshold`` standard deviations above their trailing mean.

    The inequality is cross-multiplied and squared, so it compares only integers and is exact.
    """
    n = int(lookback_days)
    decimal_type = "decimal(38, 0)"
    sums = f"""aggregate(slice(days, place - {n} + 1, {n}).cases_311,
        struct(0L AS total, CAST(0 AS {decimal_type}) AS squares),
        (sums, c) -> if(c = 0, sums,
            struct(sums.total + c AS total, sums.squares + CAST(c AS {decimal_type}) * c AS squares)))"""
    return (
        _explode_block_series(panel)
        .filter(f"place >= {n} AND day.cases_311 >= {int(min_cases)}")
        .selectExpr(*BLOCK, "day.*", f"inline(array({sums}))")
        .selectExpr(
            "*",
            f"CAST({n} * cases_311 - total AS {decimal_type}) AS excess",
            f"{n} * squares - CAST(total AS {decimal_type}) * total AS scatter",
        )
        .filter(f"excess > 0 AND excess * excess > {int(z_threshold) ** 2} * scatter")
        .selectExpr(
            *BLOCK,
            "date",
            "cases_311",
            f"total / {n} AS history_mean",
            f"sqrt(scatter) / {n} AS history_sd",
            "permits > 0 AS filming",
        )
    )


def _explode_block_series(panel: DataFrame) -> DataFrame:
    """Return one row per block and ``day``, with the ``days`` array and the day's index as ``place``."""
    return build_block_series(panel).selectExpr("*", "posexplode(days) AS (place, day)")

"""Measure complaint lift on filming days against each block's quiet-day baseline.

Functions take the panel or the output of `compute_block_lift`. A filming day has ``permits > 0``;
all other days are quiet. The row count per block is bounded by the length of the study window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.bootstrap import bootstrap_ratio_interval
from geopanel.operators.keyed import skew_join
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans.blocks import BLOCK
from geopanel.session import materialize
from geopanel.study import Study

AREA_LEVEL_EXPR = (
    "decode(grouping(boro) + grouping(boro_cd), 0, 'district', 1, 'borough', 'city')"
)
IS_COMPARABLE = "filming_days > 0 AND quiet_days > 0"
# Use a single division of integers so that equal fractions give equal values and ties are exact.
EXCESS_CASES_PER_DAY_EXPR = """try_divide(filming_cases * quiet_days - quiet_cases * filming_days,
                              filming_days * quiet_days)"""


def compute_block_lift(panel: DataFrame) -> DataFrame:
    """Compute each block's quiet-day ``baseline``, ``expected`` filming-day cases and ``lift``."""
    agg_exprs = named_exprs(
        filming_days="count_if(permits > 0)",
        quiet_days="count_if(permits = 0)",
        filming_cases="sum(if(permits > 0, cases_311, 0))",
        quiet_cases="sum(if(permits = 0, cases_311, 0))",
    )
    return (
        panel.groupBy(*BLOCK, "boro_cd")
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            "try_divide(quiet_cases, quiet_days) AS baseline",
            "baseline * filming_days AS expected",
            "try_divide(filming_cases, expected) AS lift",
        )
    )


def compute_area_lift(block_lifts: DataFrame) -> DataFrame:
    """Compute district, borough and city lift as a ratio of sums over comparable blocks."""
    sum_exprs = {
        name: f"sum({name})" for name in ("filming_days", "filming_cases", "expected")
    }
    return (
        block_lifts.filter(IS_COMPARABLE)
        .rollup("boro", "boro_cd")
        .agg(*named_exprs(level=AREA_LEVEL_EXPR, blocks="count(*)", **sum_exprs))
        .select("level", "boro", "boro_cd", "blocks", *sum_exprs)
        .selectExpr("*", "try_divide(filming_cases, expected) AS lift")
    )


def rank_most_sensitive_blocks(
    block_lifts: DataFrame, top_n: int = 20, min_days: int = 3
) -> DataFrame:
    """Return each borough's ``top_n`` blocks by excess complaints per filming day."""
    window_spec = (
        "PARTITION BY boro ORDER BY extra_per_day DESC, filming_days DESC, block"
    )
    output_cols = [
        "block",
        "boro_cd",
        "filming_days",
        "filming_cases",
        "baseline",
        "extra_per_day",
    ]
    return (
        block_lifts.filter(f"filming_days >= {int(min_days)} AND quiet_days > 0")
        .selectExpr("*", f"{EXCESS_CASES_PER_DAY_EXPR} AS extra_per_day")
        .filter("extra_per_day > 0")
        .selectExpr("boro", f"row_number() OVER ({window_spec}) AS rank", *output_cols)
        .filter(f"rank <= {int(top_n)}")
    )


def bootstrap_lift_intervals(
    block_lifts: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute each borough's lift and a bootstrap confidence interval over comparable blocks."""
    sampling_units = block_lifts.filter(IS_COMPARABLE).selectExpr(
        "boro",
        "block AS unit_id",
        "filming_cases AS numerator",
        "expected AS denominator",
    )
    intervals = bootstrap_ratio_interval(
        materialize(sampling_units), "boro", confidence
    ).filter("ratio IS NOT NULL")
    return intervals.toDF("boro", "blocks", "lift", "lift_low", "lift_high")


def compute_lift_by_exposure(panel: DataFrame, exposure_col: str) -> DataFrame:
    """Compute lift against block baselines, grouped by borough and ``exposure_col``."""
    quiet_totals = {
        name: f"sum({name}) OVER (PARTITION BY boro, block)"
        for name in ("calm", "calm_days")
    }
    return (
        panel.groupBy(*BLOCK, exposure_col)
        .agg(
            *named_exprs(
                days="count(*)",
                cases="sum(cases_311)",
                calm_days="count_if(permits = 0)",
                calm="sum(if(permits = 0, cases_311, 0))",
            )
        )
        .selectExpr(
            "*",
            f"try_divide({quiet_totals['calm']}, {quiet_totals['calm_days']}) AS baseline",
        )
        .filter("baseline IS NOT NULL")
        .groupBy("boro", exposure_col)
        .agg(
            *named_exprs(
                block_days="sum(days)",
                cases="sum(cases)",
                expected="sum(days * baseline)",
            )
        )
        .selectExpr("*", "try_divide(cases, expected) AS lift")
    )


def compute_dose_response(panel: DataFrame, max_dose: int = 5) -> DataFrame:
    """Compute lift by the number of reserved segments nearby, capped at ``max_dose``."""
    return compute_lift_by_exposure(
        panel.selectExpr("*", f"int(least(permits, {int(max_dose)})) AS dose"), "dose"
    )


def compute_lift_by_spell(panel: DataFrame, max_spell: int = 5) -> DataFrame:
    """Compute lift by spell number (a block's nth run of filming days); 0 denotes quiet days."""
    date_window = "OVER (PARTITION BY boro, block ORDER BY date)"
    spell_no_expr = f"int(least(count_if(starts) {date_window}, {int(max_spell)}))"
    with_spell_starts = panel.selectExpr(
        "*", f"permits > 0 AND lag(permits, 1, 0) {date_window} = 0 AS starts"
    )
    return compute_lift_by_exposure(
        with_spell_starts.selectExpr(
            "*", f"if(permits > 0, {spell_no_expr}, 0) AS spell_no"
        ),
        "spell_no",
    )


def compare_filmed_to_unfilmed(panel: DataFrame) -> DataFrame:
    """Compare mean complaints of filmed and unfilmed blocks for each district-day with filming."""
    agg_exprs = named_exprs(
        filmed_blocks="count_if(permits > 0)",
        unfilmed_blocks="count_if(permits = 0)",
        filmed_mean="avg(if(permits > 0, cases_311, NULL))",
        unfilmed_mean="avg(if(permits = 0, cases_311, NULL))",
    )
    return (
        panel.groupBy("boro_cd", "date")
        .agg(*agg_exprs)
        .filter("filmed_blocks > 0")
        .selectExpr("*", "try_divide(filmed_mean, unfilmed_mean) AS ratio")
    )


def compute_complaint_type_lift(
    blocks: DataFrame,
    feature_index: ShapeIndex,
    permit_days: DataFrame,
    case_points: DataFrame,
    study: Study,
) -> DataFrame:
    """Compute lift per agency and complaint type across all comparable blocks."""
    filmed_blocks = (
        feature_index.near(permit_days.select("x", "y", "date"))
        .groupBy(*BLOCK)
        .agg(
            *named_exprs(
                filming_dates="collect_set(date)",
                filming_days="size(collect_set(date))",
            )
        )
        .selectExpr("*", f"{study.days} - filming_days AS quiet_days")
        .filter(IS_COMPARABLE)
        .join(blocks, BLOCK, "left_semi")
    )
    group_cols = ["agency", "complaint_type"]
    return (
        skew_join(
            feature_index.near(case_points.select("x", "y", "date", *group_cols)),
            filmed_blocks,
            BLOCK,
        )
        .selectExpr(
            "*",
            "array_contains(filming_dates, date) AS filming",
            "points * features AS n",
        )
        .groupBy(*group_cols)
        .agg(
            *named_exprs(
                filming_cases="sum(if(filming, n, 0))",
                quiet_cases="sum(if(filming, 0, n))",
                expected="sum(if(filming, 0, n) * filming_days / quiet_days)",
            )
        )
        .selectExpr("*", "try_divide(filming_cases, expected) AS lift")
    )


def estimate_fixed_effects(panel: DataFrame) -> DataFrame:
    """Estimate each borough's excess complaints per filming day using two-way fixed effects.

    The panel is balanced, so demeaning by block and date is equivalent to fitting an intercept for
    each. The standard error is clustered by block. Demeaned values are scaled by the row count to
    keep them integer-valued: a borough with no variation gives exactly 0, so its estimate is null.
    """
    observations = materialize(
        panel.selectExpr(
            *BLOCK, "date", "double(int(permits > 0)) AS f", "double(cases_311) AS c"
        )
    )
    boro_window = "OVER (PARTITION BY boro)"
    block_window = "OVER (PARTITION BY boro, block)"
    date_totals = (
        observations.groupBy("boro", "date")
        .agg(*named_exprs(n="double(count(*))", date_f="sum(f)", date_c="sum(c)"))
        .selectExpr(
            "*",
            f"count(*) {boro_window} AS t",
            *(f"sum(date_{v}) {boro_window} AS all_{v}" for v in "fc"),
        )
    )
    demeaned_filming, demeaned_cases = (
        f"(n * t * {v} - n * block_{v} - t * date_{v} + all_{v})" for v in "fc"
    )
    block_stats = materialize(
        skew_join(observations, date_totals, ["boro", "date"])
        .selectExpr("*", *(f"sum({v}) {block_window} AS block_{v}" for v in "fc"))
        .groupBy(*BLOCK)
        .agg(
            *named_exprs(
                filmed="count_if(f > 0)",
                dd=f"sum({demeaned_filming} * {demeaned_filming})",
                de=f"sum({demeaned_filming} * {demeaned_cases})",
            )
        )
    )
    slopes = block_stats.groupBy("boro").agg(
        *named_exprs(slope="try_divide(sum(de), sum(dd))")
    )
    return (
        skew_join(block_stats, slopes, ["boro"])
        .groupBy("boro")
        .agg(
            *named_exprs(
                blocks="count(*)",
                filming_days="sum(filmed)",
                effect="max(slope)",
                std_error="try_divide(sqrt(sum(power(de - slope * dd, 2))), sum(dd))",
            )
        )
    )

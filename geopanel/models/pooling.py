"""Per-block filming sensitivity, partially pooled across district, borough and city.

Each level is assumed to be normally distributed around its parent, with the variance estimated by
the method of DerSimonian and Laird (1986). Blocks with many filming days stay close to their raw
estimate, while blocks with few or none shrink towards their district's estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs, stable_sum
from geopanel.operators.keyed import skew_join
from geopanel.plans.blocks import BLOCK
from geopanel.session import materialize

_Z_95 = 1.959964


def estimate_pooled_sensitivity(panel: DataFrame) -> DataFrame:
    """Estimate each block's extra complaints per filming day, raw and pooled, with a 95% interval.

    ``own_weight`` is the weight of the block's raw estimate in ``sensitivity``. Pooled estimates
    are null only if no block in the city has both filming and non-filming days.
    """
    baseline_cases = "if(permits = 0, cases_311, NULL)"
    poisson_variance = (
        f"try_divide(sum({baseline_cases}) + 0.5D, count({baseline_cases}))"
    )
    blocks = materialize(
        panel.groupBy(*BLOCK, "boro_cd").agg(
            *named_exprs(
                filming_days="count_if(permits > 0)",
                quiet_days="count_if(permits = 0)",
                estimate=f"avg(if(permits > 0, cases_311, NULL)) - avg({baseline_cases})",
                # Use the Poisson variance as a lower bound; bursty counts are overdispersed.
                noise=f"greatest(var_pop({baseline_cases}), {poisson_variance})",
            )
        )
    )
    mean_effect = blocks.filter("estimate IS NOT NULL").selectExpr(
        f"try_divide({stable_sum('estimate / (1 + noise)')}, {stable_sum('1 / (1 + noise)')})"
    )
    added_variance = double_literal(max(mean_effect.first()[0] or 0, 0))
    variance = f"try_divide(noise + {added_variance}, filming_days) + try_divide(noise, quiet_days)"
    pooled = shrink_estimates(
        blocks.selectExpr("*", f"{variance} AS variance"), ["boro", "boro_cd"]
    )
    return pooled.select(
        *BLOCK,
        "boro_cd",
        "filming_days",
        *named_exprs(
            raw_sensitivity="estimate",
            sensitivity="pooled",
            std_error="sqrt(pooled_variance)",
            sensitivity_low=f"pooled - {double_literal(_Z_95)} * sqrt(pooled_variance)",
            sensitivity_high=f"pooled + {double_literal(_Z_95)} * sqrt(pooled_variance)",
        ),
        "own_weight",
    )


def shrink_estimates(units: DataFrame, hierarchy: Sequence[str]) -> DataFrame:
    """Apply hierarchical shrinkage, adding ``pooled``, ``pooled_variance`` and ``own_weight``.

    ``units`` is read several times and has an ``estimate`` and its positive ``variance``, both null
    for unobserved units. ``hierarchy`` lists the grouping columns from coarsest to finest.
    """
    tau_squared = double_literal(_estimate_excess_variance(units, hierarchy))
    precision = stable_sum(f"1 / (variance + {tau_squared})")
    groups = units.groupBy(*hierarchy).agg(
        *named_exprs(
            estimate=f"try_divide({stable_sum(f'estimate / (variance + {tau_squared})')}, {precision})",
            variance=f"try_divide(1, {precision})",
        )
    )
    if hierarchy:
        parents = shrink_estimates(materialize(groups), hierarchy[:-1]).selectExpr(
            *hierarchy,
            "struct(pooled AS estimate, pooled_variance AS variance) AS parent",
        )
        with_parent = skew_join(units, parents, hierarchy)
    else:
        with_parent = units.withColumn(
            "parent", groups.selectExpr("struct(*)").scalar()
        )
    parent_weight = "(1 - own_weight)"
    return with_parent.selectExpr(
        *units.columns,
        f"coalesce({tau_squared} / ({tau_squared} + variance), 0) AS own_weight",
        f"own_weight * coalesce(estimate, 0) + {parent_weight} * parent.estimate AS pooled",
        f"{parent_weight} * ({tau_squared} + {parent_weight} * parent.variance) AS pooled_variance",
    )


def _estimate_excess_variance(units: DataFrame, group_cols: Sequence[str]) -> float:
    """Estimate the within-group variance of the true values (tau squared), net of sampling noise."""
    sums = named_exprs(
        n="count(*)",
        w=stable_sum("1 / variance"),
        ww=stable_sum("1 / (variance * variance)"),
        wy=stable_sum("estimate / variance"),
        wyy=stable_sum("estimate * estimate / variance"),
    )
    per_group = units.filter("estimate IS NOT NULL").groupBy(*group_cols).agg(*sums)
    excess = stable_sum("wyy - wy * wy / w - (n - 1)")
    scale = stable_sum("w - ww / w")
    moment_estimate = per_group.filter("n > 1 AND w > 0").selectExpr(
        f"try_divide({excess}, {scale})"
    )
    return max(moment_estimate.first()[0] or 0.0, 0.0)

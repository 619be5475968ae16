"""Deterministic bootstrap confidence intervals for a ratio of sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs, stable_sum
from geopanel.operators.keyed import skew_join
from geopanel.session import fan_out, materialize

REPLICATES = 1500
BAG_SIZE = 2000

# Each bag's replicates are split into this many groups, which can run in separate tasks.
_REPLICATE_GROUPS = 16


def bootstrap_ratio_interval(
    units: DataFrame,
    key: str,
    confidence: float = 0.95,
    replicates: int = REPLICATES,
    bag_size: int = BAG_SIZE,
) -> DataFrame:
    """Compute ``units``, ``ratio``, ``low`` and ``high`` per key by resampling with replacement.

    The input is read twice and must have ``unit_id``, ``numerator`` and ``denominator`` columns.
    Resamples whose denominators sum to 0 are excluded.

    Each group's units are hashed into bags of about ``bag_size`` or fewer, purely for parallelism:
    a resample first draws a sample count for each bag, then samples within the bags. All draws are
    seeded, so reruns and task retries give the same result. Resamples are shuffled only as sums.
    """
    num_bags_by_key = units.groupBy(key).agg(
        *named_exprs(_bags=f"ceil(count(*) / {int(bag_size)})")
    )
    members = "sort_array(collect_list(struct(double(numerator) AS n, double(denominator) AS d)))"
    bags = materialize(
        skew_join(units, num_bags_by_key, [key])
        .groupBy(key, *named_exprs(bag="pmod(xxhash64(unit_id), _bags)"))
        .agg(*named_exprs(members=members))
    )
    # Replicate 0 takes every unit once, so the point estimate is computed the same way as the resamples.
    sample_index = (
        "if(replicate = 0, draw, int(pmod(xxhash64(seed, draw), size(members))))"
    )
    sums = (
        fan_out(bags.join(_draw_bag_counts(bags, key, replicates), [key, "bag"]))
        .selectExpr("*", "posexplode(picks) AS (turn, draws)")
        .where("draws > 0")
        .selectExpr("*", f"share + turn * {_REPLICATE_GROUPS} AS replicate")
        .selectExpr("*", f"xxhash64({key}, bag, replicate) AS seed")
        .selectExpr("*", "explode(sequence(0, draws - 1)) AS draw")
        .selectExpr(key, "bag", "replicate", f"members[{sample_index}] AS unit")
        .groupBy(key, "bag", "replicate")
        .agg(*named_exprs(units="count(*)", n="sum(unit.n)", d="sum(unit.d)"))
    )
    ratios = sums.groupBy(key, "replicate").agg(
        *named_exprs(
            units="sum(units)",
            ratio=f"try_divide({stable_sum('n')}, {stable_sum('d')})",
        )
    )
    tail_prob = (1 - confidence) / 2
    resampled_ratio = "if(replicate > 0, ratio, NULL)"
    return ratios.groupBy(key).agg(
        *named_exprs(
            units="max(units)",
            ratio="max(if(replicate = 0, ratio, NULL))",
            low=f"percentile({resampled_ratio}, {double_literal(tail_prob)})",
            high=f"percentile({resampled_ratio}, {double_literal(1 - tail_prob)})",
        )
    )


def _draw_bag_counts(bags: DataFrame, key: str, replicates: int) -> DataFrame:
    """Draw multinomial sample counts (``picks``) for each bag and replicate group (``share``)."""

    def draw_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key_value, bag_ids, sizes, replicate_group, seed in (
            row for batch in batches for row in batch.to_numpy(object)
        ):
            group_size = len(range(replicate_group, replicates + 1, _REPLICATE_GROUPS))
            num_units = sizes.sum()
            counts = np.random.default_rng(seed % 2**64).multinomial(
                num_units, sizes / num_units, group_size
            )
            if replicate_group == 0:
                counts[0] = sizes
            yield pd.DataFrame(
                {
                    key: key_value,
                    "bag": bag_ids,
                    "share": replicate_group,
                    "picks": list(counts.T),
                }
            )

    bag_size_aggs = named_exprs(
        listed="sort_array(collect_list(struct(bag, size(members) AS size)))"
    )
    replicate_groups = (
        bags.groupBy(key)
        .agg(*bag_size_aggs)
        .selectExpr(
            key,
            "listed.bag",
            "listed.size",
            f"explode(sequence(0, {_REPLICATE_GROUPS - 1})) AS share",
        )
    )
    schema = f"{key} {dict(bags.dtypes)[key]}, bag bigint, share int, picks array<int>"
    seeded = replicate_groups.selectExpr("*", f"xxhash64({key}, share) AS seed")
    return fan_out(seeded).mapInPandas(draw_counts, schema)

"""Running aggregates over groups that may be too large for one task.

A standard window function sorts each group in a single task. Here each group is split into range
buckets, which are aggregated independently and then combined with the totals of preceding buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import replicate_rows
from geopanel.session import materialize, get_shuffle_partition_count

BUCKETS_PER_CORE = 4

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def with_range_buckets(
    rows: DataFrame, column: str, buckets: int | None = None
) -> DataFrame:
    """Add an ascending ``bucket`` based on approximate quantiles of a non-null numeric column."""
    buckets = (
        buckets or BUCKETS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    probabilities = [i / buckets for i in range(1, buckets)]
    boundaries = sorted(
        set(rows.approxQuantile(column, probabilities, 0.25 / buckets))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=column, outputCol="bucket"
    )
    return bucketizer.transform(rows).withMetadata("bucket", {})


def partition_by_range(
    rows: DataFrame, *order: Column | str, buckets: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order``, add the partition id as ``bucket`` and materialize."""
    partitioned = rows.repartitionByRange(
        buckets or get_shuffle_partition_count(rows.sparkSession), *order
    )
    return materialize(partitioned.withColumn("bucket", spark_partition_id()))


def with_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Args:
        rows: Input with a ``bucket`` column that is non-decreasing in ``order``. It is read twice.
        keys: Non-null grouping columns; empty to aggregate over the whole table. Only a group's
            per-bucket totals are shuffled to a single task, never all of its rows.
        order: The sort order within a group.
        aggregates: For each new column, ``"sum"``, ``"max"`` or ``"min"`` and a SQL expression.
            With no preceding rows, a sum is 0 and the others are null.
    """
    bucket_keys = [*keys, "bucket"]
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    bucket_window = f"OVER ({partition_clause} ORDER BY bucket {frame})"
    row_window = f"OVER (PARTITION BY {', '.join(bucket_keys)} ORDER BY {', '.join(order)} {frame})"

    total_exprs = {}
    prefix_exprs = {}
    result_exprs = {}
    for name, (agg, expr) in aggregates.items():
        total_exprs[f"_{name}"] = f"{agg}({expr})"
        prefix_exprs[f"_{name}"] = f"{agg}(_{name}) {bucket_window}"
        result_exprs[name] = _COMBINE_TEMPLATES[agg].format(
            f"_{name}", f"{agg}({expr}) {row_window}"
        )
    prefix_totals = (
        rows.groupBy(*bucket_keys)
        .agg(*named_exprs(**total_exprs))
        .select(*bucket_keys, *named_exprs(**prefix_exprs))
    )
    return rows.join(prefix_totals, bucket_keys).select(
        *rows.columns, *named_exprs(**result_exprs)
    )


def with_row_index(rows: DataFrame, order: str, index_col: str) -> DataFrame:
    """Add a zero-based global index ordered by a numeric column. Duplicates get consecutive values."""
    row_counts = materialize(
        rows.groupBy(*rows.columns).agg(*named_exprs(_copies="count(*)"))
    )
    bucketed = with_range_buckets(row_counts, order)
    with_offsets = with_preceding(bucketed, [], [order], _ahead=("sum", "_copies"))
    return replicate_rows(with_offsets, "_copies").selectExpr(
        f"_ahead + copy - 1 AS {index_col}", *rows.columns
    )

"""Joins and aggregations by key that stay balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod

from geopanel.session import fan_out, materialize, get_shuffle_partition_count

MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_FIELD = 24


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table to a DataFrame whose join keys may be heavily skewed.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Neither holds when the lookup
    was just grouped by the same keys. Also joining on a hash of the keys restores both conditions.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS _key"
    joined = df.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key", *keys], how
    )
    return joined.drop("_key")


def salt(df: DataFrame, salt_by: Column | str) -> Column:
    """Return a salt column with as many possible values as there are shuffle partitions."""
    return pmod(F.hash(salt_by), lit(get_shuffle_partition_count(df.sparkSession)))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join like `skew_join`, but split hot keys regardless of the AQE settings.

    Rows are salted by ``salt_by``, and each lookup row is replicated only for the salt values that
    occur with its key. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", salt(df, salt_by))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def distinct_join_keys(
    df: DataFrame, *keys: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return a batch's distinct keys for a semi or anti join against a much larger stored table.

    The keys are broadcast if their estimated size is at most ``max_bytes``, so the stored table is
    only scanned. AQE alone would shuffle that table before detecting that the batch is small.
    """
    distinct_keys = materialize(df.select(*keys).distinct())
    row_bytes = f"octet_length(concat_ws('', {', '.join(keys)})) + {_BYTES_PER_FIELD * len(keys)}"
    total_bytes = distinct_keys.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return broadcast(distinct_keys) if total_bytes <= max_bytes else distinct_keys


def get_latest_records(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Return the row with the highest ``order`` per non-null key, using map-side aggregation."""
    value_columns = [name for name in df.columns if name != key]
    latest_row = expr(
        f"max_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _row"
    )
    deduplicated = df.filter(f"{key} IS NOT NULL").groupBy(key).agg(latest_row)
    return deduplicated.select(
        *(key if name == key else f"_row.{name}" for name in df.columns)
    )


def replicate_rows(df: DataFrame, count_expr: str, chunk: int = 4096) -> DataFrame:
    """Replicate each row ``count_expr`` times and add a 1-based ``copy`` index.

    Copies are generated in chunks distributed across all tasks, so a high count causes no skew.
    """
    return (
        df.selectExpr("*", f"bigint({count_expr}) AS _times")
        .filter("_times > 0")
        .selectExpr("*", f"explode(sequence(1L, _times, {chunk}L)) AS _first")
        .transform(fan_out)
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {chunk - 1}, _times))) AS copy",
        )
        .drop("_times", "_first")
    )

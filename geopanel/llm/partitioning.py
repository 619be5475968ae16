"""Deterministic sampling, and joins to lookup tables that are usually small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from geopanel.operators.keyed import MAX_BROADCAST_BYTES, salted_join


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame's JSON size is within the broadcast threshold."""
    size_bytes = rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Join a materialized lookup table by broadcast if it fits, or with a salted join otherwise."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key)
    return salted_join(rows, lookup, [key], salt_by)


def hash_fraction(value: Column | str) -> Column:
    """Hash a value to a deterministic, uniformly distributed number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(value), 12) + 0.5) / float(2**52)


def hash_sample(rows: DataFrame, size: int, total: int, column: str) -> DataFrame:
    """Sample slightly more than ``size`` out of ``total`` rows by hashing ``column``."""
    return rows.filter(hash_fraction(column) <= (1.1 * size + 32) / max(total, 1))


def bounded_sample(rows: DataFrame, size: int, total: int, column: str) -> DataFrame:
    """Return at most ``size`` rows from `hash_sample`, in a deterministic pseudorandom order."""
    return (
        hash_sample(rows, size, total, column)
        .orderBy(hash_fraction(column))
        .limit(size)
    )

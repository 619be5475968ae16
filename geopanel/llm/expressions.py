"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null ``(id, content)`` join key that distinguishes documents sharing an id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("content"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even with repeated or nested references."""
    return transform(array(value), lambda x: func(x))[0]


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to ``limit`` in descending order, always including 1."""
    exponents = sequence(length(F.bin(limit)) - 1, lit(0))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def count_below(sorted_values: Column, bound: Column, steps: Column) -> Column:
    """Count the elements of a sorted array that are less than ``bound``, using binary search.

    ``steps`` must hold the `powers_of_two` up to the size of the array.
    """

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < bound, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def cumulative_sums(values: Column) -> Column:
    """Compute the cumulative sums of an array of non-null integers in O(n log n) time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - step), lit(0))
        )

    return bind(
        values, lambda arr: aggregate(powers_of_two(size(arr)), arr, add_shifted)
    )

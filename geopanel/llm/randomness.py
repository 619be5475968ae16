"""A battery of randomness tests for tokens, as built-in expressions.

Every test's null hypothesis is that the characters were drawn independently and uniformly from
the alphabet of the token's encoding, as those of a generated key are. Small p-values therefore
speak for words, identifiers and paths.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    btrim,
    cbrt,
    ceil,
    coalesce,
    create_map,
    exp,
    greatest,
    instr,
    least,
    lit,
    log2,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from geopanel.llm.expressions import bind

# Smallest first. Every size is even, which the runs test relies on.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_WORD_OR_NUMBER = r"\A(?:[A-Z]?[a-z]*|[A-Z]+|[0-9]+)\z"
_CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
_BINS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64


def infer_encoding(token: Column) -> Column:
    """The smallest of `ALPHABETS` that holds a token; null for none, plain words and numbers."""
    choice = when(token.rlike(_WORD_OR_NUMBER), None)
    for name, alphabet in ALPHABETS.items():
        choice = choice.when(btrim(token, lit(alphabet)) == "", name)
    return choice


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The p-values ``symbols``, ``classes``, ``runs`` and ``serial`` of two or more characters."""

    def tests(alphabet: Column) -> Column:
        middle = (F.length(alphabet) + 1) / 2
        centred = transform(
            split(token, ""), lambda char: instr(alphabet, char) - middle
        )
        products = bind(centred, _adjacent_products)
        return bind(
            products,
            lambda pairs: struct(
                _symbol_uniformity_test(token, alphabet).alias("symbols"),
                _class_uniformity_test(token, alphabet).alias("classes"),
                _runs_test(pairs).alias("runs"),
                _serial_correlation_test(pairs, F.length(alphabet)).alias("serial"),
            ),
        )

    alphabets = create_map(*(lit(text) for pair in ALPHABETS.items() for text in pair))
    return bind(alphabets[encoding], tests)


def combined_p_value(tests: Column) -> Column:
    """One p-value for a `battery`, by Simes's rule, which allows for its correlated tests.

    It is rounded up to one of 513 grades, so that counts of p-values stay a small table.
    """
    ordered = bind(
        tests, lambda p: sort_array(array(p.symbols, p.classes, p.runs, p.serial))
    )
    simes = array_min(transform(ordered, lambda p, rank: p * 4 / (rank + 1)))
    grade = ceil(log2(greatest(simes, lit(_MIN_P_VALUE))) * _BINS_PER_HALVING)
    return F.pow(2.0, least(grade, lit(0)) / _BINS_PER_HALVING)


def compute_rejection_thresholds(tests: DataFrame) -> DataFrame:
    """Per ``stratum``, the ``limit`` up to which Benjamini and Hochberg's rule rejects p-values.

    ``tests`` has a row per hypothesis, with its ``stratum``, that stratum's ``level`` and a graded
    ``p_value``. Strata in which nothing is rejected get no row.
    """
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy("p_value")) / F.sum("count").over(
        stratum
    )
    return (
        tests.groupBy("stratum", "level", "p_value")
        .count()
        .withColumn("share", share)
        .filter("p_value <= level * share")
        .groupBy("stratum")
        .agg(F.max("p_value").alias("limit"))
    )


def _adjacent_products(values: Column) -> Column:
    later = F.slice(values, 2, size(values))
    return transform(later, lambda value, place: value * values[place])


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Pearson's test that all symbols of the alphabet are equally frequent."""
    length = octet_length(token)
    symbols = octet_length(alphabet)

    def add_square(total: Column, symbol: Column) -> Column:
        return total + F.pow(length - octet_length(replace(token, symbol)), 2)

    squares = aggregate(split(alphabet, ""), lit(0.0), add_square)
    return _chi_squared_tail(squares * symbols / length - length, symbols - 1)


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """The same test on capitals, small letters and the rest, which has power on short tokens."""
    terms, present = [], []
    for pattern in map(lit, _CHARACTER_CLASSES):
        share = regexp_count(alphabet, pattern) / F.length(alphabet)
        expected = share * F.length(token)
        misfit = try_divide(F.pow(regexp_count(token, pattern) - expected, 2), expected)
        terms.append(coalesce(misfit, lit(0.0)))
        present.append(ceil(share))
    return _chi_squared_tail(reduce(add, terms), reduce(add, present) - 1)


def _runs_test(products: Column) -> Column:
    """Whether there are too few or too many runs within the lower or upper half of the alphabet."""
    changes = size(F.filter(products, lambda product: product < 0))
    excess = greatest(F.abs(changes - size(products) / 2) - 0.5, lit(0.0))
    return 2 * _normal_tail(excess / sqrt(size(products) / 4))


def _serial_correlation_test(products: Column, symbols: Column) -> Column:
    """Whether a symbol's place in the alphabet is correlated with that of the next."""
    total = aggregate(products, lit(0.0), lambda so_far, product: so_far + product)
    variance = (symbols * symbols - 1) / 12
    return 2 * _normal_tail(F.abs(total) / variance / sqrt(size(products)))


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """Wilson and Hilferty's cube-root approximation."""

    def deviate(degrees: Column) -> Column:
        variance = 2 / (9 * degrees)
        return (cbrt(statistic / degrees) - 1 + variance) / sqrt(variance)

    return _normal_tail(bind(freedom, deviate))


def _normal_tail(deviate: Column) -> Column:
    """Börjesson and Sundberg's approximation, within 0.3% of the true tail."""

    def tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.510))
        return when(z >= 0, beyond).otherwise(1 - beyond)

    return bind(deviate, tail)

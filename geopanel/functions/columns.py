"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer


def named_exprs(**expressions: str) -> list[Column]:
    """Build one column per SQL expression, aliased to its keyword name."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal; a bare ``1.5`` would be parsed as a decimal."""
    return f"{float(value)!r}D"


def array_literal(values: Iterable[int | float]) -> str:
    """Format numbers as a SQL array of integers or doubles."""
    literals = (
        double_literal(value) if isinstance(value, float) else str(int(value))
        for value in values
    )
    return f"array({', '.join(literals)})"


def evaluate_once(column: Column) -> Column:
    """Wrap a column in a single-row generator to prevent repeated evaluation.

    Spark inlines a column's expression into every downstream filter that references it, which
    would parse the same text several times. Generator output cannot be inlined.
    """
    return explode_outer(array(column))


def stable_sum(expr: str) -> str:
    """Build a SQL expression that sums doubles independently of row order.

    Uses fixed-point arithmetic, falling back to a regular sum for values that are too large.
    """
    decimal_sum = f"double(try_sum(try_cast({expr} AS decimal(38, 18))))"
    return f"if(sum(abs({expr})) < 1e19, {decimal_sum}, sum({expr}))"

"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geopanel.queries import (
    complaints,
    effects,
    feeds,
    maps,
    models,
    panels,
    shoots,
    streams,
    streets,
)

QUERY_MODULES = (
    panels,
    feeds,
    streets,
    maps,
    complaints,
    shoots,
    effects,
    models,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

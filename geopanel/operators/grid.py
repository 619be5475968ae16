"""A square grid index that turns a proximity search into an equi-join on cells.

The grid has multiple levels, each eight times coarser than the previous one. An object is assigned
to the finest level where it spans few cells, so one huge or malformed geometry cannot explode into
millions of rows. Typical data uses level 0 only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from geopanel.functions.columns import double_literal

CELL_KEY = ["_column", "_row", "_level"]

_LEVEL_STEP = 8
_MAX_CELLS_ACROSS = 32
# Pad bounding boxes by slightly more than the radius so floating-point error drops no candidates.
_TOLERANCE = 1e-3


def reach(radius: float) -> str:
    """Return a SQL literal for the bounding box padding needed to cover the radius."""
    return double_literal(radius + _TOLERANCE)


def cell_index(coordinate: str, size: str) -> str:
    """Return SQL for the index of the grid column or row that contains a coordinate."""
    return f"floor(({coordinate}) / {size})"


def cells_between(low: str, high: str, size: str) -> str:
    """Return SQL that explodes an interval into the grid columns or rows it intersects."""
    return f"explode(sequence({cell_index(low, size)}, {cell_index(high, size)}))"


def cell_size_at_level(level: str, cell_size: float) -> str:
    """Return SQL for the side length of a cell at the given level."""
    return f"({double_literal(cell_size)} * power({_LEVEL_STEP}, {level}))"


def level_for_extent(extent: str, cell_size: float) -> str:
    """Return SQL for the finest level that fits an object whose longer side is ``extent``."""
    max_extent = double_literal(cell_size * _MAX_CELLS_ACROSS)
    return f"int(ceil(log({_LEVEL_STEP}, greatest(least({extent}, 1e308D) / {max_extent}, 1D))))"


def collect_distinct_levels(*dfs: DataFrame, column: str = "_level") -> list[int]:
    """Collect the sorted distinct levels. The range of a double limits them to fewer than 400."""
    levels = reduce(DataFrame.union, (df.select(column) for df in dfs))
    return sorted(levels.agg(collect_set(column)).first()[0]) or [0]

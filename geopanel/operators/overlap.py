"""Exact intersection area of two shapes, using slab decomposition.

The plane is split into horizontal slabs in which no edge ends or crosses another. The width of the
intersection is linear within a slab, so its area is the width at mid-height times the height. This
also holds for holes, self-intersecting rings and overlapping polygons. The per-pair sorting is
done in NumPy; Spark finds and distributes the pairs.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-6


def flatten_edges(polygons: str = "polygons") -> Column:
    """Flatten a shape into one array of x1, y1, x2, y2 and the polygon index for every edge."""
    return expr(f"""
        flatten(flatten(flatten(transform({polygons}, (rings, part) -> transform(rings, ring ->
            transform(slice(ring, 2, size(ring)), (corner, i) ->
                array(ring[i].x, ring[i].y, corner.x, corner.y, double(part))))))))""")


def intersection_area(left: str, right: str) -> Column:
    """Return the intersection area of two `flatten_edges` columns under the even-odd rule."""

    @pandas_udf("double")
    def compute_areas(left_shapes: pd.Series, right_shapes: pd.Series) -> pd.Series:
        return pd.Series(
            [_intersection_area(a, b) for a, b in zip(left_shapes, right_shapes)],
            dtype="float64",
        )

    # Mark the UDF nondeterministic so that a filter on the result does not evaluate it twice.
    return compute_areas.asNondeterministic()(left, right)


def _intersection_area(left: np.ndarray, right: np.ndarray) -> float:
    edges = np.concatenate([left, right]).reshape(-1, 5)
    is_right = np.arange(len(edges)) >= len(left) // 5
    polygon_ids = 2 * edges[:, 4] + is_right
    segments = edges[:, :4] - np.tile(edges[0, :2], 2)

    boundaries = np.unique(segments[:, 1])
    while True:
        slab, edge, bottom_x, top_x = _edges_by_slab(segments, boundaries)
        refined = np.union1d(
            boundaries, _crossing_heights(boundaries, slab, bottom_x, top_x)
        )
        if len(refined) == len(boundaries):
            break
        boundaries = refined

    # Sweeping east, a polygon's edges alternate between entry and exit; each slab has an even count.
    signs = np.empty(len(edge))
    signs[np.argsort(polygon_ids[edge], kind="stable")] = np.resize([1, -1], len(edge))
    in_both = (np.cumsum(signs * is_right[edge]) > 0) & (
        np.cumsum(signs * ~is_right[edge]) > 0
    )
    trapezoid_areas = np.diff(bottom_x + top_x) / 2 * np.diff(boundaries)[slab[:-1]]
    return float(trapezoid_areas[in_both[:-1]].sum())


def _edges_by_slab(
    segments: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return slab index, edge index, bottom x and top x, sorted by slab and then west to east."""
    start, stop = np.sort(np.searchsorted(boundaries, segments[:, [1, 3]]), axis=1).T
    slab_counts = stop - start
    edge = np.repeat(np.arange(len(segments)), slab_counts)
    slab = np.arange(len(edge)) + np.repeat(stop - np.cumsum(slab_counts), slab_counts)
    x1, y1, x2, y2 = segments[edge].T
    bottom_x, top_x = (
        x1 + (x2 - x1) * ((boundaries[i] - y1) / (y2 - y1)) for i in (slab, slab + 1)
    )
    order = np.lexsort((bottom_x + top_x, slab))
    return slab[order], edge[order], bottom_x[order], top_x[order]


def _crossing_heights(
    boundaries: np.ndarray, slab: np.ndarray, bottom_x: np.ndarray, top_x: np.ndarray
) -> np.ndarray:
    """Return the y coordinates at which adjacent edges in a slab intersect."""
    bottom_dx = np.diff(bottom_x)
    top_dx = np.diff(top_x)
    crosses = (
        (np.diff(slab) == 0)
        & (np.minimum(bottom_dx, top_dx) < -_TOLERANCE)
        & (bottom_dx * top_dx < 0)
    )
    i = slab[:-1][crosses]
    return (
        boundaries[i]
        + (boundaries[i + 1] - boundaries[i])
        * bottom_dx[crosses]
        / (bottom_dx - top_dx)[crosses]
    )

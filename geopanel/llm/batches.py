"""Helpers for the Arrow batches that tasks work on."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices that each exceed a total weight by less than one row."""
    part = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs of the given lengths laid end to end, the place of every item within its run."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)

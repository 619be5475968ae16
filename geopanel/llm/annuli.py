"""Per-task pivot-distance search: compute score bounds for annuli and scan them best-first."""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from geopanel.llm.batches import positions_in_runs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel lower than any valid score.
NO_SCORE = -(2**63) + 1

_ROWS_PER_ANNULUS = 256
_QUERY_BATCH_SIZE = 2048
_KMEANS_STEPS = 5
_PIVOT_STEPS = 16
# Relative to the squared norms used in a bound, and well above its rounding error.
_TOLERANCE = 1e-6


def norms(points: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.linalg.norm(points.astype(float), axis=1)


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest pivot and the distance to it."""
    offsets = norms(pivots) ** 2 / 2
    batches = np.array_split(points.astype(float), len(points) // _QUERY_BATCH_SIZE + 1)
    nearest = np.concatenate(
        [(batch @ pivots.T - offsets).argmax(axis=1) for batch in batches]
    )
    return nearest, norms(points - pivots[nearest])


def fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit up to ``num_pivots`` k-means centroids to a shuffled sample; use the origin if empty."""
    if not sample.size:
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:num_pivots].astype(float)
    for _ in range(_KMEANS_STEPS):
        nearest, _ = find_nearest_pivots(sample, pivots)
        sums = np.zeros_like(pivots)
        sizes = np.bincount(nearest, minlength=len(pivots))
        np.add.at(sums, nearest, sample.astype(float))
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors, each between an ``inner`` and an ``outer`` radius around a ``pivot``.

    ``norm`` is the maximum vector norm in each group.
    """

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    norm: np.ndarray

    def only(self, mask: np.ndarray) -> Annuli:
        """Return the annuli selected by ``mask``."""
        extents = (self.pivot, self.inner, self.outer, self.norm)
        return Annuli(self.pivots, *(values[mask] for values in extents))

    def promise(self, queries: np.ndarray) -> np.ndarray:
        """Return a scaled, approximate pivot score for each query and annulus.

        Uses integer arithmetic so that every task ranks the annuli in exactly the same order.
        """
        return (queries @ np.rint(_PIVOT_STEPS * self.pivots).astype(np.int64).T)[
            :, self.pivot
        ]

    def ceiling(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and annulus.

        The triangle inequality gives a minimum distance from query q to any vector x in an annulus,
        and q.x = (|q|² + |x|² - |q - x|²) / 2. Also, q.x is at most the pivot's score plus
        |q| times the outer radius. The tighter of the two bounds is used.
        """
        query_norm = norms(queries)[:, None]
        pivot_norm = norms(self.pivots)[self.pivot]
        pivot_score = (queries.astype(float) @ self.pivots.T)[:, self.pivot]
        distance = np.sqrt(
            np.maximum(query_norm**2 + pivot_norm**2 - 2 * pivot_score, 0)
        )
        min_distance = np.maximum(
            np.maximum(distance - self.outer, self.inner - distance), 0
        )
        triangle_bound = (query_norm**2 + self.norm**2 - min_distance**2) / 2
        upper_bound = np.minimum(triangle_bound, pivot_score + query_norm * self.outer)
        return upper_bound + _TOLERANCE * (
            1 + query_norm**2 + pivot_norm**2 + self.norm**2
        )


class Shard:
    """Indexed vectors, sorted by pivot and distance and partitioned into narrow annuli."""

    def __init__(
        self,
        pivots: np.ndarray,
        ids: np.ndarray,
        points: np.ndarray,
        pivot_ids: np.ndarray,
        distances: np.ndarray,
    ) -> None:
        key_order = np.lexsort((distances, pivot_ids))
        is_annulus_start = (
            positions_in_runs(np.bincount(pivot_ids)) % _ROWS_PER_ANNULUS == 0
        )
        # Sort by id within each annulus so that score ties resolve to the lowest id.
        order = key_order[np.lexsort((ids[key_order], is_annulus_start.cumsum()))]
        starts = np.flatnonzero(is_annulus_start)
        point_norms = norms(points)[order]
        self.annuli = Annuli(
            pivots,
            pivot_ids[order][starts],
            np.minimum.reduceat(distances[order], starts),
            np.maximum.reduceat(distances[order], starts),
            np.maximum.reduceat(point_norms, starts),
        )
        self._ids = np.split(ids[order], starts[1:])
        self._points = np.split(points[order], starts[1:])
        self.scores_computed = 0

    def search(self, queries: np.ndarray, min_scores: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` hits that score at least its entry in ``min_scores``.

        The result has three rows: query index, id and score.
        """
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            hits = self._expand(queries[batch], min_scores[batch], k)
            hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
            results.append(
                hits[:, positions_in_runs(np.bincount(hits[0])) < k]
                + [[start], [0], [0]]
            )
        return np.concatenate(results, axis=1)

    def _expand(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Scan each query's annuli by descending upper bound until none can change its top ``k``.

        The rank limit grows fourfold per round, so queries that scan the same annulus can share
        one matrix multiplication.
        """
        bounds = self.annuli.ceiling(queries)
        rank = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        # Doubles multiply faster and are exact as long as no sum can exceed 2**53.
        fits_double = norms(queries).max() * self.annuli.norm.max(initial=0) < 2**52
        query_matrix = queries.astype(float if fits_double else np.int64)

        # The first column is each query's pruning threshold: its k-th best score so far.
        top_k = np.repeat(min_scores[:, None], k, axis=1)
        hits = [np.empty((3, 0), np.int64)]
        start, stop = 0, 1
        while (
            pending := (start <= rank) & (rank < stop) & (bounds >= top_k[:, :1])
        ).any():
            for annulus in np.flatnonzero(pending.any(axis=0)):
                active = np.flatnonzero(
                    pending[:, annulus] & (bounds[:, annulus] >= top_k[:, 0])
                )
                ids = self._ids[annulus]
                scores = (query_matrix[active] @ self._points[annulus].T).astype(
                    np.int64
                )
                self.scores_computed += scores.size
                top_k[active] = np.partition(
                    np.hstack([top_k[active], scores]), -k, axis=1
                )[:, -k:]
                threshold = top_k[active, :1]
                tied = scores == threshold
                row, column = np.nonzero(
                    (scores > threshold) | (tied & (tied.cumsum(axis=1) <= k))
                )
                hits.append(np.stack([active[row], ids[column], scores[row, column]]))
            start, stop = stop, 4 * stop
        hits = np.concatenate(hits, axis=1)
        return hits[:, hits[2] >= top_k[hits[0], 0]]

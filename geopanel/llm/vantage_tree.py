"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node partitions the points it owns, its *primaries*, by distance from a vantage point. By the
triangle inequality, only fingerprints near the boundary can have a match on the other side, so they
are copied there as *replicas*. The top levels of a tree partition the corpus into overlapping
shards, and each task builds the subtree for its shard.

Hamming distances concentrate around their mean, so a wide margin would replicate most fingerprints.
Two fingerprints within d bits are within d // 2 bits in at least one of their halves. Each half
therefore gets its own tree with that narrower margin, and a node uses all 64 bits only if that
gives a better split.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)

_ALL_BITS = 2**64 - 1
_TRIAL_POINTS = 256
_TRIAL_VANTAGES = 4
_PAIRS_PER_BLOCK = 2**19

# A node's (primaries, replicas).
Members = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Split:
    """A boundary at ``radius`` around a vantage point, measured over the bits in ``mask``.

    The distances of two matching fingerprints from that point differ by at most ``reach``.
    """

    vantage: int
    mask: int
    radius: int
    reach: int

    def branches(
        self, primaries: np.ndarray, replicas: np.ndarray
    ) -> tuple[Members, Members]:
        """Return the inner and outer branches.

        Primaries are only replicated inwards, so no pair is compared twice.
        """
        primary_dist, replica_dist = (
            _hamming_distances(points, self.vantage, self.mask)
            for points in (primaries, replicas)
        )
        is_outside = primary_dist > self.radius
        new_replicas = primaries[
            is_outside & (primary_dist <= self.radius + self.reach)
        ]
        inner_replicas = np.concatenate(
            [replicas[replica_dist <= self.radius + self.reach], new_replicas]
        )
        outer_replicas = replicas[replica_dist > self.radius - self.reach]
        return (primaries[~is_outside], inner_replicas), (
            primaries[is_outside],
            outer_replicas,
        )


@dataclass(frozen=True)
class VantageTree:
    """The tree for one of the `HALF_MASKS`. Node n has children 2n and 2n + 1; the root is 1."""

    half: int
    max_distance: int
    splits: dict[int, Split]

    @classmethod
    def fit(
        cls, half: int, max_distance: int, sample: np.ndarray, num_shards: int
    ) -> VantageTree:
        """Build a tree's top levels, splitting distinct sample points into roughly equal shards."""
        tree = cls(half, max_distance, {})
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            should_split = len(points) > 1.4 * len(sample) / num_shards and node < 2**62
            if should_split and (split := tree._best_split(points)):
                tree.splits[node] = split
                (inner, _), (outer, _) = split.branches(points, points[:0])
                stack += [(2 * node, inner), (2 * node + 1, outer)]
        return tree

    def route(self, points: np.ndarray) -> Iterator[tuple[int, Members]]:
        """Route fingerprints to shards, yielding each shard id with its primaries and replicas."""
        stack = [(1, (points, points[:0]))]
        while stack:
            node, members = stack.pop()
            if not any(map(len, members)):
                continue
            if node in self.splits:
                stack += enumerate(self.splits[node].branches(*members), 2 * node)
            else:
                yield node, members

    def pairs(
        self, primaries: np.ndarray, replicas: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield this tree's pairs in one shard as (2, n) arrays. No pair appears in both trees."""
        stack = [(primaries, replicas)]
        while stack:
            primaries, replicas = stack.pop()
            should_split = (
                len(primaries) * (len(primaries) + len(replicas)) > _PAIRS_PER_BLOCK
            )
            if should_split and (split := self._best_split(primaries)):
                stack += split.branches(primaries, replicas)
            elif len(primaries):
                yield from self._compare(primaries, replicas)

    def _compare(
        self, primaries: np.ndarray, replicas: np.ndarray
    ) -> Iterator[np.ndarray]:
        points = np.concatenate([primaries, replicas])
        block_size = max(_PAIRS_PER_BLOCK // len(primaries), 1)
        for start in range(0, len(points), block_size):
            distances = np.bitwise_count(
                points[start : start + block_size, None] ^ primaries
            )
            right_idx, left_idx = np.divmod(
                np.flatnonzero(distances <= self.max_distance), len(primaries)
            )
            matches = np.stack([primaries[left_idx], points[start + right_idx]])[
                :, start + right_idx > left_idx
            ]
            in_second_tree = (
                _hamming_distances(matches[0], matches[1], HALF_MASKS[0])
                > self.max_distance // 2
            )
            if (tree_matches := matches[:, in_second_tree == bool(self.half)]).size:
                yield tree_matches

    def _best_split(self, points: np.ndarray) -> Split | None:
        """Return the candidate median split that leaves the fewest comparisons.

        Returns None if no candidate separates the points, as with a single point.
        """
        sample = points[:: len(points) // _TRIAL_POINTS + 1]
        rng = np.random.default_rng(len(points))
        vantages = np.concatenate(
            [
                sample[:_TRIAL_VANTAGES],
                rng.integers(_ALL_BITS, size=_TRIAL_VANTAGES, dtype="u8"),
            ]
        )
        best_split, best_cost = None, np.inf
        metrics = (HALF_MASKS[self.half], self.max_distance // 2), (
            _ALL_BITS,
            self.max_distance,
        )
        for mask, reach in metrics:
            for vantage in vantages.tolist():
                counts = np.bincount(
                    _hamming_distances(sample, vantage, mask), minlength=65 + reach
                )
                cdf = counts.cumsum() / len(sample)
                radius = int(np.abs(cdf - 0.5).argmin())
                inner_fraction = cdf[radius]
                inner_only_fraction = cdf[radius - reach] if radius >= reach else 0.0
                cost = inner_fraction * cdf[radius + reach] + (1 - inner_fraction) * (
                    1 - inner_only_fraction
                )
                if 0 < inner_fraction < 1 and cost < best_cost:
                    best_split = Split(vantage, mask, radius, reach)
                    best_cost = cost
        return best_split


def _hamming_distances(
    points: np.ndarray, others: np.ndarray | int, mask: int
) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(others)) & np.uint64(mask)).view(
        np.int8
    )

"""A double-array trie of byte strings (Aoe, 1989) with vectorised prefix search."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Only search this many trailing slots for free space, which keeps build time linear.
_WINDOW_SIZE = 4096


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where state s transitions on byte b to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0. ``value`` holds the value of the key ending at each state, or -1 if none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys, using first-fit placement for each state's children."""
        base, check, value = {}, {}, {}
        # Bit i of `occupied` represents slot window_start + i.
        window_start, occupied = 0, 1
        stack = [(0, 0, sorted(values))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            conflicts = 0
            for byte in children:
                conflicts |= occupied >> byte
            offset = (~conflicts & (conflicts + 1)).bit_length() - 1
            base[state] = window_start + offset
            for byte, group in children.items():
                occupied |= 1 << (offset + byte)
                check[base[state] + byte] = state
                stack.append((base[state] + byte, depth + 1, group))
            shift = max(occupied.bit_length() - _WINDOW_SIZE, 0)
            window_start = window_start + shift
            occupied = occupied >> shift

        arrays = np.full((3, max(base.values()) + 256), -1, np.int32)
        for array, entries in zip(arrays, (base, check, value)):
            array[list(entries)] = list(entries.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in ``data``, shortest keys first.

        A match starting at offset i is limited to ``max_lengths[i]`` bytes, which must be positive.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            is_valid = self.check[next_states] == states
            values = self.value[next_states]
            matched = np.flatnonzero(is_valid & (values >= 0))
            yield starts[matched], values[matched]
            length += 1
            active = np.flatnonzero(is_valid & (max_lengths[starts] > length))
            starts = starts[active]
            states = next_states[active]

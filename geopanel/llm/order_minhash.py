"""Order MinHash: document fingerprints whose similarity decreases with edit distance.

Standard MinHash treats text as a set of k-mers, ignoring both repetition and order. Order MinHash
numbers the occurrences of each k-mer. Each hash function then selects the few smallest numbered
k-mers, which are hashed together in text order (Marçais, DeBlasio, Pandey and
Kingsford, "Locality-sensitive hashing for the edit distance", Bioinformatics 2019).

The hash functions are rotations of a single hash ring. Each gives a uniformly random permutation
of the k-mers, and all share one sort. Only built-in row-level expressions are used, so there is no
shuffle, and a text of n symbols takes O(n log n) time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from geopanel.llm.expressions import bind, count_below, null_to_empty, powers_of_two

# Regexes for one symbol. Long words are split so that text without spaces still has many symbols.
WORD_PATTERN = r"\S{1,24}"
CHARACTER_PATTERN = r"(?s)."

SLOT_BYTES = 2

# Each k-mer is packed into a long: hash in the upper 32 bits, text position in the lower 32.
_POSITION_MASK = 2**32 - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHashConfig:
    """Order MinHash parameters. Fingerprints are comparable only if built with the same config.

    Attributes:
        k: Symbols per k-mer. A k-mer starts at every symbol, so the last few are shorter.
        picks: K-mers per tuple. Higher values are more sensitive to order; 1 ignores order.
        slots: Tuples per fingerprint, each hashed to `SLOT_BYTES` bytes.
        symbol: Regex matching one symbol, such as `WORD_PATTERN` or `CHARACTER_PATTERN`.
    """

    k: int = 2
    picks: int = 2
    slots: int = 64
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.slots) < 1:
            raise ValueError("k, picks and slots must be at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of the full text.

        Null texts and texts with no symbols have the same fingerprint. If a text has fewer k-mers
        than ``picks``, every tuple contains all of them.
        """
        symbols = regexp_extract_all(null_to_empty(text), lit(self.symbol), 0)
        by_kmer = sort_array(bind(symbols, self._kmers))
        ring = sort_array(bind(by_kmer, _number_occurrences))
        return unhex(concat_ws("", bind(ring, self._slots)))

    def _kmers(self, symbols: Column) -> Column:
        def pack_kmer(first: Column, position: Column) -> Column:
            rest = (get(symbols, position + offset) for offset in range(1, self.k))
            return xxhash64(first, *rest).bitwiseAND(_HASH_MASK) + position

        return transform(symbols, pack_kmer)

    def _slots(self, ring: Column) -> Column:
        """Return the hex-encoded tuple hash for each rotation of the sorted k-mers."""
        origins = [
            (slot * 2**32 // self.slots - 2**31) << 32 for slot in range(self.slots)
        ]

        def hash_slot(start: Column) -> Column:
            selected = transform(
                F.slice(ring, 1, self.picks),
                lambda _, i: ring[(start + i) % size(ring)],
            )
            in_text_order = sort_array(transform(selected, _swap_halves))
            digest = xxhash64(
                transform(in_text_order, lambda kmer: kmer.bitwiseAND(_POSITION_MASK))
            )
            return lpad(
                F.hex(digest.bitwiseAND(256**SLOT_BYTES - 1)), 2 * SLOT_BYTES, "0"
            )

        def find_start_indices(steps: Column) -> Column:
            rotations = expr(f"array({', '.join(f'{origin}L' for origin in origins)})")
            return transform(rotations, lambda origin: count_below(ring, origin, steps))

        return transform(bind(powers_of_two(size(ring)), find_start_indices), hash_slot)


def with_fingerprints(
    docs: DataFrame,
    config: OrderMinHashConfig = OrderMinHashConfig(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` computed from the text alone to every row, including duplicates."""
    return docs.withColumn("fingerprint", config.fingerprint(text_column))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots, from 0 to 1, or null if either fingerprint is null."""

    def compute_similarity(pair: Column) -> Column:
        def count_matches(acc: Column, start: Column) -> Column:
            a, b = (substring(pair[side], start, SLOT_BYTES) for side in (0, 1))
            return acc + (a == b).cast("int")

        starts = sequence(lit(1), length(pair[0]), lit(SLOT_BYTES))
        return aggregate(starts, lit(0), count_matches) / (length(pair[0]) / SLOT_BYTES)

    # Inside a lambda, Spark would resolve a column name to an earlier alias in the same select.
    return bind(array(left, right), compute_similarity)


def _number_occurrences(by_kmer: Column) -> Column:
    """Rehash each of the sorted k-mers together with its zero-based occurrence number."""

    def rehash_all(steps: Column) -> Column:
        def rehash_kmer(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(_HASH_MASK)
            is_duplicate = get(by_kmer, index - 1) >= kmer_hash
            occurrence = when(
                is_duplicate, index - count_below(by_kmer, kmer_hash, steps)
            ).otherwise(0)
            return xxhash64(kmer_hash + occurrence).bitwiseAND(
                _HASH_MASK
            ) + kmer.bitwiseAND(_POSITION_MASK)

        return transform(by_kmer, rehash_kmer)

    return bind(powers_of_two(size(by_kmer)), rehash_all)


def _swap_halves(kmer: Column) -> Column:
    return shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32))

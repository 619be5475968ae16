"""Vectorized feature hashing of words and stems with NumPy."""

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from geopanel.llm.batches import positions_in_runs, slice_by_weight

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Word prefixes act as language-independent stems that match inflections and compounds.
STEM_LENGTHS = (4, 5, 6, 7, 8)

_BYTES_AT_ONCE = 2**18
_BMP_SIZE = 2**16
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LMN" for code in range(_BMP_SIZE)]
)
# One odd multiplier per character position, and a salt that distinguishes whole words from stems.
_MULTIPLIERS = np.random.PCG64(0).random_raw(256) | np.uint64(1)
_WHOLE_WORD_SALT = np.uint64(0x9E3779B97F4A7C15)


def extract_word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and 64-bit hash of every word and stem occurrence in UTF-8 texts.

    Words are lowercased runs of letters, marks and digits. Results are yielded in chunks of
    bounded size, and a text is never split across chunks.
    """
    for chunk in slice_by_weight(pc.binary_length(texts).to_numpy(), _BYTES_AT_ONCE):
        lowercased = [
            text.decode(errors="replace").lower() for text in texts[chunk].to_pylist()
        ]
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
        )
        in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        text_ends = np.cumsum([len(text) + 1 for text in lowercased])
        words_per_text = np.diff(np.searchsorted(starts, text_ends), prepend=0)
        rows = np.repeat(np.arange(chunk.start, chunk.stop), words_per_text)
        lengths = ends - starts

        terms = (
            code_points[in_word]
            * _MULTIPLIERS[positions_in_runs(lengths).astype(np.uint8)]
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), terms.cumsum()])
        offsets = lengths.cumsum() - lengths
        features = [
            (
                rows,
                prefix_sums[offsets + lengths]
                - prefix_sums[offsets]
                + _WHOLE_WORD_SALT,
            )
        ]
        for stem_length in STEM_LENGTHS:
            long_enough = np.flatnonzero(lengths >= stem_length)
            rows = rows[long_enough]
            offsets = offsets[long_enough]
            lengths = lengths[long_enough]
            features.append(
                (rows, prefix_sums[offsets + stem_length] - prefix_sums[offsets])
            )
        rows, hashes = map(np.concatenate, zip(*features))
        yield rows, hashes.view(np.int64)


def count_known_features(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Count each text's occurrences of the features in a sorted vocabulary.

    Returns a (3, n) array in sparse COO format: text indices, vocabulary indices and counts.
    """
    # Prefilter on the top 20 bits to reject most hashes before the binary search.
    prefilter = np.zeros(2**20, bool)
    prefilter[vocabulary >> 44] = True
    chunks = [np.empty((3, 0), np.int64)]
    for rows, hashes in extract_word_features(texts):
        candidates = np.flatnonzero(prefilter[hashes >> 44])
        if len(candidates):
            vocab_idx = np.searchsorted(vocabulary, hashes[candidates]) % len(
                vocabulary
            )
            flat_idx = (rows[candidates] * len(vocabulary) + vocab_idx)[
                vocabulary[vocab_idx] == hashes[candidates]
            ]
            flat_idx, counts = np.unique(flat_idx, return_counts=True)
            chunks.append(np.stack([*np.divmod(flat_idx, len(vocabulary)), counts]))
    return np.concatenate(chunks, axis=1)

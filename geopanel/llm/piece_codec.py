"""Encode text to SentencePiece ids with unigram Viterbi search, and decode ids back to text.

Each direction is a single pass over Arrow batches with no shuffle. Text is first split wherever no
piece can span two adjacent bytes, mostly at word boundaries. The best path must pass through every
such boundary, so the fragments in a batch are deduplicated and searched together with vectorised
operations.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from pyspark.sql.types import DataType, StructType

from geopanel.llm.batches import positions_in_runs, slice_by_weight
from geopanel.llm.expressions import null_to_empty
from geopanel.llm.piece_model import PieceModel
from geopanel.session import repartition_for_parsing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_ITEMS = 2**21
_LATTICE_BYTES = 2**17


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    verify: bool = False,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and the piece ``ids`` of each text's most likely segmentation.

    Out-of-vocabulary characters use byte fallback. So does a literal space marker, which preserves
    it through decoding. Ties go to the path with the longer last piece. If ``verify`` is set, the
    ids are decoded immediately and ``round_trip`` indicates whether the result matches the input.

    Null and empty texts produce no ids, and long texts are not truncated. Rows are encoded
    independently, regardless of id. Empty input gives empty output, and other columns are ignored.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, pc.equal(codec.decode(ids), texts)] if verify else [ids]

    result_ddl = "ids array<int>" + ", round_trip boolean" * verify
    return _map_column_in_batches(
        docs,
        keep,
        null_to_empty(text_column).cast("binary"),
        model,
        encode_batch,
        result_ddl,
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from each row's piece ids.

    Space markers become spaces, and the dummy prefix is removed. Control ids produce no output,
    null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 becomes U+FFFD.
    A null or empty array decodes to an empty string. Other edge cases are handled as in `encode`.
    """
    ids = coalesce(col(ids_column).cast("array<long>"), array())
    decoded = _map_column_in_batches(
        df, keep, ids, model, lambda codec, chunk: [codec.decode(chunk)], "text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _map_column_in_batches(
    df: DataFrame,
    keep: Sequence[str],
    input_column: Column,
    model: PieceModel,
    convert: Callable[[_Codec, pa.Array], list[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``convert`` to a column in size-limited chunks, passing ``keep`` columns through."""
    result_schema = DataType.fromDDL(result_ddl)
    passthrough_names = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*passthrough_names).schema, *result_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _Codec(model)
        for batch in batches:
            values = batch["given"]
            get_lengths = (
                pc.list_value_length
                if pa.types.is_nested(values.type)
                else pc.binary_length
            )
            for chunk in slice_by_weight(
                get_lengths(values).to_numpy(), _MAX_BATCH_ITEMS
            ):
                passthrough = [column[chunk] for column in batch.columns[1:]]
                yield pa.record_batch(
                    [*passthrough, *convert(codec, values[chunk])], schema.names
                )

    passthrough = (
        col(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_names)
    )
    return repartition_for_parsing(
        df.select(input_column.alias("given"), *passthrough)
    ).mapInArrow(process_batches, schema)


class _Codec:
    """Per-task encoder and decoder with lookup tables derived from the model."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._lengths = pc.binary_length(model.surfaces).to_numpy()
        data = _flatten_bytes(model.surfaces)
        self._joined = np.zeros(2**16, bool)
        self._joined[_byte_pairs(data)[positions_in_runs(self._lengths)[1:] > 0]] = True
        self._marked = pc.starts_with(model.surfaces, " ").to_numpy(
            zero_copy_only=False
        )
        self._marked[[*model.byte_ids, model.unknown_id]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        prefix = b" " * self._model.dummy_prefix
        prefixed = [text and prefix + text for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_starts = _offsets([len(text) for text in prefixed])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[_byte_pairs(data)]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        distinct = fragments.dictionary
        chunks = slice_by_weight(pc.binary_length(distinct).to_numpy(), _LATTICE_BYTES)
        chunk_paths = [self._best_paths(distinct[chunk]) for chunk in chunks]
        paths = pa.chunked_array(chunk_paths, pa.list_(pa.int32())).combine_chunks()
        ordered_paths = paths.take(fragments.indices)
        piece_offsets = ordered_paths.offsets.take(
            np.searchsorted(boundaries, text_starts)
        )
        return pa.ListArray.from_arrays(piece_offsets, ordered_paths.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        model = self._model
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(model.scores)), flat_ids, model.unknown_id
        )
        data = _flatten_bytes(model.surfaces.take(flat_ids))
        piece_starts = _offsets(self._lengths[flat_ids])
        bounds = piece_starts[_offsets(ids.value_lengths().to_numpy())]

        starts, ends = bounds[:-1].copy(), bounds[1:]
        if model.dummy_prefix:
            non_empty = np.flatnonzero(starts < ends)
            first_visible = (
                np.searchsorted(piece_starts, starts[non_empty], side="right") - 1
            )
            starts[non_empty] += self._marked[flat_ids[first_visible]]
        return pa.array(
            [data[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()
        )

    def _best_paths(self, fragments: pa.Array) -> pa.Array:
        """Return the piece ids on the Viterbi path of each non-empty fragment.

        A fragment of n bytes has n + 1 lattice nodes. Step i relaxes the outgoing edges of node i
        in every fragment; no two of these edges share a destination node.
        """
        model = self._model
        data = _flatten_bytes(fragments)
        sizes = pc.binary_length(fragments).to_numpy()
        positions = positions_in_runs(sizes)
        start_nodes = _offsets(sizes + 1)[:-1]

        max_lengths = np.repeat(sizes, sizes) - positions
        (single_starts, single_ids), *multibyte_matches = model.trie.matches(
            data, max_lengths
        )
        byte_pieces = model.byte_ids[data]
        byte_pieces[single_starts] = single_ids
        starts, pieces = map(
            np.concatenate, zip((np.arange(len(data)), byte_pieces), *multibyte_matches)
        )
        steps = positions.astype(np.min_scalar_type(sizes.max()))[starts]
        order = np.argsort(steps, kind="stable")
        pieces = pieces[order]
        src_nodes = (np.repeat(start_nodes, sizes) + positions)[starts[order]]
        dst_nodes = src_nodes + self._lengths[pieces]
        scores = model.scores[pieces]

        best_scores = np.full(len(data) + len(sizes), -np.inf)
        best_scores[start_nodes] = 0
        backpointers = np.full(len(best_scores), -1, np.int32)
        bounds = _offsets(np.bincount(steps)).tolist()
        for step in map(slice, bounds, bounds[1:]):
            candidates = best_scores[src_nodes[step]] + scores[step]
            is_better = candidates > best_scores[dst_nodes[step]]
            improved = dst_nodes[step][is_better]
            best_scores[improved], backpointers[improved] = (
                candidates[is_better],
                pieces[step][is_better],
            )

        on_path = np.zeros(len(best_scores), bool)
        nodes = start_nodes + sizes
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._lengths[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] >= 0]
        counts = np.add.reduceat(on_path, start_nodes, dtype=np.int32)
        return pa.ListArray.from_arrays(_offsets(counts), backpointers[on_path])


def _offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, dtype=np.int32, out=offsets[1:])
    return offsets


def _flatten_bytes(strings: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of a binary array, which must not contain nulls."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset :]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[len(strings)]]


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]

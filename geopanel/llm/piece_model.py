"""A SentencePiece vocabulary, read from its model file and laid out in arrays for tasks."""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from geopanel.llm.double_array import DoubleArrayTrie

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# How much less than the rarest piece a character scores that has to be spelled in bytes.
FALLBACK_PENALTY = 10.0

# Field numbers and codes of the model file, which is a protocol buffer.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_TRAINER_TYPE = 3
_TRAINER_SPACE_AS_SUFFIX = 24
_UNIGRAM = 1
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """Pieces with log scores.

    Attributes:
        trie: From the bytes of each ordinary piece, with spaces for its markers, to its id.
        scores: The log score of each id. A character spelled in bytes pays on its first byte.
        surfaces: The bytes that each id decodes to.
        byte_ids: The id that stands for each of the 256 bytes.
        unknown_id: The id that ids outside the vocabulary are decoded as.
        dummy_prefix: Whether a space is put before a text, to make its first word like any other.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown_id: int
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Read a model that has byte fallback and leaves text unnormalised; others are refused.

        A unigram model brings its log probabilities. Other models only rank their pieces, and get
        the log probabilities that Zipf's law gives those ranks. Their ids then decode as ever, but
        a text may be cut differently than by the model's own merges.
        """
        fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for number, value in fields
            if number == _MODEL_PIECE
        ]
        trainer, normalizer = (
            dict(_parse_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_MODEL_TRAINER, _MODEL_NORMALIZER)
        )
        kinds = np.array([piece.get(_PIECE_KIND, _NORMAL) for piece in pieces])
        if (kinds == _BYTE).sum() != 256:
            raise ValueError(f"{path} has no byte fallback")
        rewrites = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZE_SPACES, True
        )
        if rewrites or trainer.get(_TRAINER_SPACE_AS_SUFFIX):
            raise ValueError(
                f"{path} rewrites text before encoding, which is not supported"
            )

        surfaces = [
            _surface_bytes(piece[_PIECE_TEXT], kind)
            for piece, kind in zip(pieces, kinds)
        ]
        scores = np.array([piece.get(_PIECE_SCORE, 0.0) for piece in pieces])
        normal = kinds == _NORMAL
        if trainer.get(_TRAINER_TYPE, _UNIGRAM) != _UNIGRAM:
            frequency = 1 / np.arange(1, normal.sum() + 1)
            scores[normal] = np.log(frequency / frequency.sum()).astype(np.float32)

        byte_ids = np.array(
            sorted(np.flatnonzero(kinds == _BYTE), key=surfaces.__getitem__)
        )
        continues = np.arange(256) & 0xC0 == 0x80
        scores[byte_ids] = np.where(
            continues, 0, scores[normal].min(initial=0) - FALLBACK_PENALTY
        )
        matched = np.flatnonzero(normal | (kinds == _USER_DEFINED)).tolist()
        return cls(
            DoubleArrayTrie.build({surfaces[piece]: piece for piece in matched}),
            scores,
            pa.array(surfaces, pa.binary()),
            byte_ids.astype(np.int32),
            int((kinds == _UNKNOWN).argmax()),
            bool(normalizer.get(_DUMMY_PREFIX, True)),
        )


def _surface_bytes(text: bytes, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    fixed = {_UNKNOWN: UNKNOWN_TEXT.encode(), _CONTROL: b""}
    return fixed.get(kind, text.replace(SPACE_MARKER.encode(), b" "))


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """The numbered fields of a message of integers, floats, strings and other messages."""
    stream = BytesIO(message)

    def integer() -> int:
        value = shift = 0
        while (byte := stream.read(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while stream.tell() < len(message):
        number, wire_type = divmod(integer(), 8)
        if wire_type == 0:
            yield number, integer()
        elif wire_type == 2:
            yield number, stream.read(integer())
        elif wire_type == 5:
            yield number, struct.unpack("<f", stream.read(4))[0]
        else:
            raise ValueError("not a SentencePiece model")

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from geopanel.llm import piece_codec, queries
from geopanel.llm.double_array import DoubleArrayTrie
from geopanel.llm.piece_model import PieceModel
from tests.llm.corpus import make_documents, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, create_df

TEXTS = [
    "Hello, world! The quick brown fox jumps over 13 lazy dogs.",
    "  leading, trailing  and      inner spaces ",
    " ",
    "tabs\tand\r\nbreaks\0",
    "Größe, niño, 東京は日本の首都です, привет, 🦩\U0010ffff",
    *(generate_text(seed, 12) for seed in range(200)),
]


def field(number, payload):
    return bytes([number << 3 | 2, len(payload)]) + payload


def make_unigram_model_file(pieces, remove_extra_whitespaces=False):
    """A model file of (text, score, kind) with byte fallback and a dummy prefix."""
    entries = (
        field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in pieces
    )
    specs = field(2, b"\x18\x01\x98\x02\x01") + field(
        3, bytes([0x18, 1, 0x20, remove_extra_whitespaces])
    )
    return b"".join(entries) + specs


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def pieces(model, library):
    type_checks = {2: library.is_unknown, 3: library.is_control, 6: library.is_byte}
    return [
        (
            library.id_to_piece(n),
            score,
            next((k for k, has_type in type_checks.items() if has_type(n)), 1),
        )
        for n, score in enumerate(model.scores)
    ]


def test_unigram_segmentation_matches_sentencepiece(spark, tmp_path, pieces):
    (tmp_path / "unigram.model").write_bytes(make_unigram_model_file(pieces))
    unigram = PieceModel.load(tmp_path / "unigram.model")
    expected = SentencePieceProcessor(str(tmp_path / "unigram.model")).encode(TEXTS)
    actual = dict(
        piece_codec.encode(make_documents(spark, enumerate(TEXTS)), unigram).collect()
    )
    # SentencePiece sums scores in single precision, so it breaks some exact ties differently.
    for n, ids in enumerate(expected):
        assert unigram.scores[actual[n]].sum() == pytest.approx(
            unigram.scores[ids].sum(), abs=1e-4
        )
    assert sum(actual[n] == ids for n, ids in enumerate(expected)) >= 0.98 * len(TEXTS)


def test_edge_case_rows_round_trip(spark, model, library):
    texts = [
        *TEXTS,
        None,
        "",
        "▁a ▁ b▁",
        "<s><0x41>",
        "a" * 30_000,
        generate_text(1, 500_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "ids", "given", "round_trip"
    )
    encoded = piece_codec.encode(
        docs, model, verify=True, keep=("doc_id", "given", "ids", "text")
    )
    for row in encoded.collect():
        assert (
            row.round_trip
            and row.given == "clutter"
            and bool(row.ids) == bool(row.text)
        )
        assert library.decode(row.ids) == (row.text or "")
    assert_same_rows(
        piece_codec.decode(encoded, model), [(n, text or "") for n, text in rows]
    )


def test_decodes_external_and_invalid_token_ids(spark, model, library):
    word, space_byte, lead_byte = map(library.piece_to_id, ("▁the", "<0x20>", "<0xE2>"))
    cases = [
        (library.encode(text, add_bos=True, add_eos=True), text) for text in TEXTS[:5]
    ]
    cases += [
        (None, ""),
        ([], ""),
        ([1], ""),
        ([space_byte, word], "  the"),
        ([lead_byte], "\ufffd"),
    ]
    cases += [([0, None, -1, 10**6, word], " ⁇ " * 4 + " the")]
    encoded = create_df(
        spark,
        [(n, ids) for n, (ids, _) in enumerate(cases)],
        "doc_id int, ids array<int>",
    )
    expected = [(n, text) for n, (_, text) in enumerate(cases)]
    assert_same_rows(piece_codec.decode(encoded, model), expected)


def test_trie_lookup_matches_brute_force():
    rng = random.Random(1)
    keys = {
        bytes(rng.choices([0, 1, 7, 128, 255], k=rng.randint(1, 7)))
        for _ in range(9000)
    }
    values = {key: n for n, key in enumerate(keys)}
    text = bytes(rng.choices([0, 1, 2, 7, 128, 255], k=3000))
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(text, np.uint8), np.arange(3000, 0, -1)
    )
    actual = {
        pair for starts, hits in matches for pair in zip(starts.tolist(), hits.tolist())
    }
    windows = (
        (start, text[start : start + size])
        for start in range(3000)
        for size in range(1, 8)
    )
    assert actual == {
        (start, values[window]) for start, window in windows if window in values
    }


def test_rejects_unsupported_models(tmp_path, pieces):
    unsupported_models = {
        "byte fallback": make_unigram_model_file(pieces[300:400]),
        "rewrites": make_unigram_model_file(pieces, True),
    }
    for reason, content in unsupported_models.items():
        (tmp_path / "other.model").write_bytes(content)
        with pytest.raises(ValueError, match=reason):
            PieceModel.load(tmp_path / "other.model")


def test_empty_tables_and_batches(spark, model):
    assert piece_codec.decode(
        piece_codec.encode(make_documents(spark, []), model), model
    ).isEmpty()
    encoded_null = piece_codec.encode(
        make_documents(spark, [(1, None)]), model, verify=True
    )
    assert_same_rows(encoded_null, [(1, [], True)])

from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from geopanel.llm.order_minhash import (
    CHARACTER_PATTERN,
    OrderMinHashConfig,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def chained_hash(parts):
    digest = 42
    for part in parts:
        data = part.encode() if isinstance(part, str) else part.to_bytes(8, "little")
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest


def reference_fingerprint(text, k, kmers_per_slot, num_slots):
    words = split_words(text)
    occurrences = Counter()
    kmer_hashes = []
    for position in range(len(words)):
        kmer = chained_hash(words[position : position + k]) >> 32 << 32
        kmer_hashes.append(chained_hash([kmer + occurrences[kmer]]) >> 32)
        occurrences[kmer] += 1
    signature = b""
    for slot in range(num_slots):
        sort_keys = [
            (value - slot * 2**32 // num_slots - 2**31) % 2**32 for value in kmer_hashes
        ]
        min_positions = sorted(range(len(words)), key=sort_keys.__getitem__)[
            :kmers_per_slot
        ]
        digest = chained_hash(
            kmer_hashes[position] for position in sorted(min_positions)
        )
        signature += (digest % 2**16).to_bytes(2)
    return signature


def mean_similarity(spark, pairs, config=OrderMinHashConfig()):
    texts = create_df(spark, pairs, "a string, b string")
    fingerprints = texts.select(
        *(config.fingerprint(name).alias(name) for name in "ab")
    )
    return fingerprints.select(avg(fingerprint_similarity(col("a"), col("b")))).first()[
        0
    ]


@pytest.mark.parametrize("shape", [(2, 2, 64), (1, 3, 5), (4, 1, 7)])
def test_fingerprints_match_reference(spark, shape):
    texts = [
        None,
        "",
        " \n",
        "one",
        "a a",
        "a b " * 300,
        generate_text(1, 20_000),
        "😀 é\xa0x",
    ]
    rows = [
        *enumerate(texts + [generate_text(n, n) for n in range(20)]),
        (None, "one"),
        (3, "one"),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows), "fingerprint", "x", "y")
    fingerprints = with_fingerprints(docs, OrderMinHashConfig(*shape)).select(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        fingerprints, [(n, reference_fingerprint(text, *shape)) for n, text in rows]
    )
    assert_native_plan(fingerprints)


def test_similarity_decreases_with_edit_distance(spark):
    def make_edited_text(seed, interval):
        words = generate_text(seed, 400).split()
        return " ".join(
            f"x{n}" if n % interval == 1 else word for n, word in enumerate(words)
        )

    scores = [
        mean_similarity(
            spark,
            [
                (generate_text(seed, 400), make_edited_text(seed, interval))
                for seed in range(10)
            ],
        )
        for interval in (1, 100, 20, 6, 2)
    ]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.01
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    halves = [
        (generate_text(seed, 200), generate_text(seed + 100, 200)) for seed in range(10)
    ]
    swapped = [(f"{first} {second}", f"{second} {first}") for first, second in halves]
    assert mean_similarity(spark, swapped, OrderMinHashConfig(picks=1)) > 0.95
    assert mean_similarity(spark, swapped) == pytest.approx(0.5, abs=0.08)
    repeated = [("ab" * 20, "ab" * 200)]
    assert (
        mean_similarity(
            spark, repeated, OrderMinHashConfig(k=3, symbol=CHARACTER_PATTERN)
        )
        < 0.1
    )


def test_similarity_ignores_alias_with_same_name_as_input_column(spark):
    pairs = create_df(
        spark, [(b"abcd", b"abce"), (b"abcd", None)], "a binary, b binary"
    )
    actual = pairs.select(
        F.hex("a").alias("a"), fingerprint_similarity(col("a"), col("b"))
    )
    assert_same_rows(actual, [("61626364", 0.5), ("61626364", None)])


def test_empty_input(spark):
    assert with_fingerprints(make_documents(spark, [])).isEmpty()

"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from geopanel.llm import randomness
from geopanel.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    assert_native_plan,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text, values_only):
    matches = [
        (match.start(group if values_only else 0), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(docs, **scan_options):
    rows = scan_secrets(docs, **scan_options).collect()
    return [(row.doc_id, list(map(tuple, row.spans))) for row in rows]


def key(seed, encoding, length):
    return "".join(
        random.Random(seed).choices(randomness.ALPHABETS[encoding], k=length)
    )


@pytest.mark.parametrize("values_only", [False, True])
def test_known_patterns_match_reference_regexes(spark, values_only):
    parts = [
        "😀",
        "é",
        " ",
        "\n",
        "ToKen",
        "api_key",
        "ſecret",
        '"',
        "=",
        " : ",
        "abcde",
        "AKIA",
    ]
    parts += ["0123456789ab", "ZZZZZZZZ", "password=", "x.y/z"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "😀 secret=" + "a" * 24,
        "passwd=hunter22 " * 20_000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "AKIA" + "7" * 16)]
    docs = add_conflicting_columns(
        make_documents(spark, rows), "spans", "tokens", "rule_0"
    )
    all_spans = collect_spans(docs, values_only=values_only)
    pattern_spans = [
        (n, [span for span in spans if span[0] != "random"]) for n, spans in all_spans
    ]
    assert to_sorted_tuples(pattern_spans) == to_sorted_tuples(
        (n, reference_spans(text, values_only)) for n, text in rows
    )
    assert {span[0] for _, spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_native_plan(scan_secrets(docs))


def test_detects_random_keys_and_ignores_identifiers(spark):
    keys = [
        key(n, encoding, 24 + n) for encoding in randomness.ALPHABETS for n in range(40)
    ]
    identifiers = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameAndClass",
        "usr/local/share/applications/menus",
        "how-to-bake-a-cake-in-10-easy-steps",
        "MAX_RETRY_COUNT_PER_CONNECTION",
        "Donaudampfschifffahrtsgesellschaft",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1" * 15,
        "-" * 40,
    ]
    texts = [
        f"é {generate_text(n, 3)} ({token})"
        for n, token in enumerate(keys + identifiers)
    ]
    reported = {
        texts[n][start:end]
        for n, spans in collect_spans(make_documents(spark, enumerate(texts)))
        for kind, start, end in spans
        if kind == "random"
    }
    assert len(reported & set(keys)) >= 0.97 * len(keys)
    assert not any(
        token in identifier for token in reported for identifier in identifiers
    )


def test_detects_key_inside_path_and_very_long_key(spark):
    path_key = key(1, "base62", 32)
    long_key = key(2, "base64", 200_000)
    spans_by_id = dict(
        collect_spans(
            make_documents(
                spark, [(1, f"see api/v1/my-files/{path_key}/raw"), (2, long_key)]
            )
        )
    )
    assert spans_by_id[1] == [("random", 20, 52)]
    assert ("random", 0, 200_000) in spans_by_id[2]


def test_randomness_tests_are_calibrated_and_detect_their_target_patterns(spark):
    def compute_p_values(tokens, encoding):
        p_values = randomness.run_randomness_tests(col("token"), lit(encoding)).alias(
            "p"
        )
        return (
            create_df(spark, zip(tokens), "token string")
            .select(p_values)
            .select("p.*")
            .toPandas()
        )

    random_p_values = compute_p_values(
        [key(seed, "base64", 64) for seed in range(2000)], "base64"
    )
    assert list((random_p_values < 0.05).mean()) == pytest.approx([0.05] * 4, abs=0.025)

    patterned_p_values = compute_p_values(
        ["0123456789abcdef" * 8, "08192a3b4c5d6e7f" * 4, "00ff0f" * 10], "hex"
    )
    assert patterned_p_values["serial"][0] < 1e-6 < patterned_p_values["symbols"][0]
    assert patterned_p_values["runs"][1] < 1e-6 < patterned_p_values["symbols"][1]
    assert patterned_p_values["symbols"][2] < 1e-6 < patterned_p_values["runs"][2]


def test_step_up_procedure_is_applied_per_stratum(spark):
    rows = [("a", 0.1, p) for p in (0.03, 0.04, 0.07, 0.5)] + [
        ("b", 0.1, 0.07),
        ("b", 0.1, 0.2),
    ]
    df = create_df(spark, rows, "stratum string, level double, p_value double")
    assert to_sorted_tuples(randomness.compute_rejection_thresholds(df)) == [
        ("a", 0.07)
    ]


def test_empty_input(spark):
    assert collect_spans(make_documents(spark, [])) == []

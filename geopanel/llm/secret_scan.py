"""Find credentials in text: by their known shapes, and by how random they look.

Entropy thresholds flag long identifiers and miss short keys. Here each long token is tested
against the alphabet of its own encoding (`geopanel.llm.randomness`) and is reported unless the
tests show structure. The work is built-in expressions throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from geopanel.llm import randomness
from geopanel.llm.expressions import bind, null_to_empty, cumulative_sums
from geopanel.session import materialize, repartition_for_parsing


@dataclass(frozen=True)
class Rule:
    """A known shape, of which leftmost, non-overlapping matches are found.

    The secret is the ``group`` with which a match ends. A match is dropped if its secret has fewer
    than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


def scan_secrets(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    values_only: bool = False,
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every row's id and ``spans``: an array of ``(kind, start, end)``.

    Offsets count code points from 0 and ends are exclusive. A rule's span is its whole match, or
    with ``values_only`` the secret without the name that it is assigned to, as suits redaction.
    Spans are ordered by start and then as the rules are, with `RANDOM` last, and they may overlap.

    The tokens tested are the runs of at least ``min_length`` characters of an encoding, and the
    equally long runs of letters and digits inside them. The corpus's distinct tokens are grouped
    by encoding and by doublings of length. In each group, tokens are dismissed as structured in
    such a way that at most ``false_discovery_rate`` of the dismissed are expected to be random.
    That rate halves with each doubling, since long tokens leave the tests power to spare.

    Texts are read once, whole, and are never shuffled by content. Null and empty texts have no
    spans. Each row gets its own result, whatever its id; copies do not sway the limits. An empty
    table gives an empty one, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("tokens need at least 2 characters to be tested")
    texts = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    text = col("text")
    known = [
        _rule_spans(text, rule, number, values_only)
        for number, rule in enumerate(rules)
    ]
    scanned = materialize(
        repartition_for_parsing(texts).select(
            "id",
            _score_tokens(text, min_length).alias("tokens"),
            *(spans.alias(f"rule_{number}") for number, spans in enumerate(known)),
        )
    )
    limits = _build_threshold_map(scanned, false_discovery_rate)

    def is_random(token: Column) -> Column:
        return token.p_value > coalesce(limits[token.stratum], lit(0.0))

    random = transform(
        F.filter("tokens", is_random),
        lambda token: _span(token.start, token.end, len(rules)),
    )
    kinds = lit([*(rule.kind for rule in rules), RANDOM_KIND])
    spans = transform(
        sort_array(concat(*scanned.columns[2:], random)),
        lambda span: struct(
            kinds[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return scanned.select(col("id").alias(id_column), spans.alias("spans"))


def _build_threshold_map(scanned: DataFrame, rate: float) -> Column:
    """A map from stratum to p-value. There are at most 8 encodings times 31 doublings."""
    tests = (
        scanned.select(inline("tokens"))
        .select(
            "digest",
            "stratum",
            (rate / F.pow(2.0, "doublings")).alias("level"),
            "p_value",
        )
        .distinct()
    )
    limits = randomness.compute_rejection_thresholds(tests).collect()
    entries = (lit(value) for row in limits for value in row)
    return create_map(*entries).cast("map<string, double>")


def _find_matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """The ``start`` and ``value`` of each match; positions come from the gaps between matches."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            when(size(values) > 0, cumulative_sums(strides)).otherwise(array()),
            lambda value, end: struct(
                (end - length(value) + offset).alias("start"), value.alias("value")
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), locate)


def _span(start: Column, end: Column, kind: int) -> Column:
    return struct(start.alias("start"), lit(kind).alias("kind"), end.alias("end"))


def _rule_spans(text: Column, rule: Rule, kind: int, values_only: bool) -> Column:
    def secret_length(match: Column) -> Column:
        return length(regexp_extract(match.value, rule.pattern, rule.group))

    def span(match: Column) -> Column:
        end = match.start + length(match.value)
        return _span(
            end - secret_length(match) if values_only else match.start, end, kind
        )

    found = _find_matches(text, rule.pattern)
    return transform(
        F.filter(found, lambda match: secret_length(match) >= rule.min_length), span
    )


def _score_tokens(text: Column, min_length: int) -> Column:
    """Place, hash, stratum and p-value of every token that has an encoding."""

    def with_parts(run: Column) -> Column:
        parts = _find_matches(run.value, f"[A-Za-z0-9]{{{min_length},}}", run.start)
        return concat(array(run), F.filter(parts, lambda part: part.value != run.value))

    def tested(token: Column) -> Column:
        doublings = length(F.bin(floor(length(token.value) / min_length))) - 1
        tests = randomness.run_randomness_tests(token.value, token.encoding)
        return struct(
            token.start.alias("start"),
            (token.start + length(token.value)).alias("end"),
            xxhash64(token.value).alias("digest"),
            doublings.alias("doublings"),
            concat_ws(":", token.encoding, doublings).alias("stratum"),
            randomness.combined_p_value(tests).alias("p_value"),
        )

    runs = _find_matches(text, rf"[\w+/-]{{{min_length},}}")
    tokens = transform(
        flatten(transform(runs, with_parts)),
        lambda token: token.withField(
            "encoding", randomness.infer_encoding(token.value)
        ),
    )
    return transform(F.filter(tokens, lambda token: token.encoding.isNotNull()), tested)

"""An exact similarity join of strings within edit distance two, without a cross join.

Two such strings become equal after deleting at most two characters from each (Bocek, Hunt and
Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Long strings have too many deletion
variants, so they rely on the pigeonhole principle: two edits leave one third of a string intact,
shifted by at most two positions (Li et al., "Pass-Join", VLDB 2011). Both signature types are
matched in a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.session import fan_out

MAX_EDITS = 2
MAX_SHORT_TEXT_LENGTH = 48


def find_similar_texts(
    texts: DataFrame,
    candidates: DataFrame,
    max_short_length: int = MAX_SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Return ``text``, ``candidate`` and ``edits`` for the distinct pairs within `MAX_EDITS`.

    Both inputs have a single string column and are read twice. An edit inserts, deletes or replaces
    one code point.
    """
    texts, candidates = (
        fan_out(df.toDF("text").distinct()) for df in (texts, candidates)
    )
    text_signatures = _generate_deletion_variants(
        texts.filter(f"length(text) <= {max_short_length + MAX_EDITS}")
    ).union(
        _generate_substring_keys(
            texts.filter(f"length(text) > {max_short_length - MAX_EDITS}"), MAX_EDITS
        )
    )
    candidate_signatures = _generate_deletion_variants(
        candidates.filter(f"length(text) <= {max_short_length}")
    ).union(
        _generate_substring_keys(
            candidates.filter(f"length(text) > {max_short_length}"), 0
        )
    )
    return (
        text_signatures.join(
            candidate_signatures.toDF("candidate", "signature").hint("merge"),
            "signature",
        )
        .select("text", "candidate")
        .distinct()
        .selectExpr("*", f"levenshtein(text, candidate, {MAX_EDITS}) AS edits")
        .filter("edits >= 0")
    )


def _generate_deletion_variants(texts: DataFrame) -> DataFrame:
    """Hash every variant with up to two characters deleted. Deleting past the end is a no-op."""
    return (
        texts.selectExpr("text", "explode(sequence(1, length(text) + 1)) AS first")
        .selectExpr("*", "overlay(text, '', first, 1) AS shorter")
        .selectExpr("*", "explode(sequence(first, length(shorter) + 1)) AS second")
        .selectExpr("text", "xxhash64(overlay(shorter, '', second, 1)) AS signature")
    )


def _generate_substring_keys(texts: DataFrame, max_offset: int) -> DataFrame:
    """Hash each string's thirds, for every length difference and shift up to ``max_offset``."""
    num_parts = MAX_EDITS + 1
    offsets = f"explode(sequence({-max_offset}, {max_offset}))"
    start = f"size * part DIV {num_parts}"
    end = f"size * (part + 1) DIV {num_parts}"
    substring_expr = f"substring(text, int({start} + shift + 1), int({end} - {start}))"
    return (
        texts.selectExpr("text", f"{offsets} AS growth")
        .selectExpr("text", "length(text) + growth AS size", f"{offsets} AS shift")
        .selectExpr("*", f"explode(sequence(0, {num_parts - 1})) AS part")
        .filter(f"{start} + shift >= 0")
        .selectExpr("text", f"xxhash64(size, part, {substring_expr}) AS signature")
    )

"""Validate saved responses from paginated API pulls, check completeness and extract records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from geopanel.functions.columns import evaluate_once, named_exprs
from geopanel.functions.parsing import parse_json_strict
from geopanel.operators.keyed import skew_join
from geopanel.session import materialize, repartition_for_parsing
from geopanel.sources.tables import CASE_FIELDS, PERMIT_FIELDS, build_string_schema

PULL_KEYS = ["pull_id", "resource", "page_size"]
DECLARED_FIELDS = {"cases": CASE_FIELDS, "permits": PERMIT_FIELDS}

# Page states for a pagination offset, in increasing order of precedence.
_MISSING, _SHORT, _FULL = 0, 1, 2


def validate_fetches(
    fetches: DataFrame, record_type: str = "struct<_unread: string>"
) -> DataFrame:
    """Add parsed ``records`` to valid fetches and a failure ``reason`` to invalid ones.

    A fetch is valid if its HTTP status is 200 and its body is a JSON array of objects.
    """
    parsed_body = when(
        expr("http_status = 200"), parse_json_strict("body", f"array<{record_type}>")
    )
    reason_expr = """CASE WHEN http_status != 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body'
                     WHEN _parsed IS NULL OR exists(_parsed, record -> record IS NULL)
                         THEN 'bad_json' END AS reason"""
    return (
        fetches.withColumn("_parsed", evaluate_once(parsed_body))
        .selectExpr("*", reason_expr, "if(reason IS NULL, _parsed, NULL) AS records")
        .drop("_parsed")
    )


def extract_records(fetches: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Extract each record from valid fetches, with its ``record_no`` and ``fields`` as strings."""
    page_cols = ["pull_id", "page_size", "fetch_id"]
    return (
        validate_fetches(fetches, f"struct<{build_string_schema(fields)}>")
        .selectExpr(*page_cols, "posexplode_outer(records) AS (place, record)")
        .filter("place IS NOT NULL")
        .selectExpr(*page_cols, "place + 1 AS record_no", "record.*")
    )


def get_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return each fetch's ``records`` count or failure ``reason``, without the response body."""
    return validate_fetches(repartition_for_parsing(fetches)).selectExpr(
        *PULL_KEYS,
        "fetch_id",
        "page_offset",
        "reason",
        "array_size(records) AS records",
    )


def trace_pagination(outcomes: DataFrame) -> DataFrame:
    """Aggregate `get_fetch_outcomes` by pull and offset, and find where each pull stops.

    Pagination runs from offset 0 to ``stop_offset``: the first partial page, which marks the pull
    ``complete``, or the first offset with no valid fetch. Pages up to that offset are marked
    ``followed`` and have the ``fetch_id`` and ``records`` count of their latest valid fetch.

    Each full page emits the next expected offset, so the stop is found with a min aggregation.
    This avoids sorting a long pull in a single task.
    """
    valid_fetch_id = "if(reason IS NULL, fetch_id, NULL)"
    is_aligned = (
        "page_size > 0 AND page_offset >= 0 AND try_mod(page_offset, page_size) = 0"
    )
    pages = materialize(
        outcomes.groupBy(*PULL_KEYS, "page_offset")
        .agg(
            *named_exprs(
                fetch_id=f"max({valid_fetch_id})",
                records=f"max_by(records, {valid_fetch_id})",
                fetches="count(*)",
                bad_fetches="count(reason)",
            )
        )
        .selectExpr("*", f"fetch_id IS NOT NULL AND {is_aligned} AS _usable")
    )
    offset_states_expr = f"""stack(3,
        0L, {_MISSING},
        if(_usable, page_offset, NULL), if(records < page_size, {_SHORT}, {_FULL}),
        if(_usable, try_add(page_offset, page_size), NULL), {_MISSING}) AS (at, state)"""
    stop_offsets = (
        pages.selectExpr(*PULL_KEYS, offset_states_expr)
        .filter("at IS NOT NULL")
        .groupBy(*PULL_KEYS, "at")
        .agg(*named_exprs(state="max(state)"))
        .filter(f"state != {_FULL}")
        .groupBy(*PULL_KEYS)
        .agg(
            *named_exprs(
                stop_offset="min(at)", complete=f"min_by(state, at) = {_SHORT}"
            )
        )
    )
    followed_expr = "_usable AND page_offset <= stop_offset AS followed"
    return (
        skew_join(pages, stop_offsets, PULL_KEYS)
        .selectExpr("*", followed_expr)
        .drop("_usable")
    )


def summarize_pulls(pages: DataFrame) -> DataFrame:
    """Aggregate `trace_pagination` to one row per pull, with the resume offset if incomplete."""
    return pages.groupBy(*PULL_KEYS, "complete").agg(
        *named_exprs(
            pages="count_if(followed)",
            records="sum(if(followed, records, 0))",
            next_offset="min(if(complete, NULL, stop_offset))",
            fetches="sum(fetches)",
            bad_fetches="sum(bad_fetches)",
        )
    )


def get_completed_fetches(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the fetches that `trace_pagination` marks as ``followed`` in complete pulls."""
    return fetches.join(pages.filter("complete AND followed"), "fetch_id", "left_semi")


def get_unusable_fetches(outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    """Return invalid fetches, and valid fetches from incomplete pulls, each with a ``reason``."""
    pull_statuses = pages.select(*PULL_KEYS, "complete").distinct()
    reason_expr = expr("coalesce(reason, if(complete, NULL, 'incomplete_pull'))")
    with_reasons = skew_join(outcomes, pull_statuses, PULL_KEYS).withColumn(
        "reason", reason_expr
    )
    return with_reasons.filter("reason IS NOT NULL").drop("complete")


def profile_schema_drift(fetches: DataFrame) -> DataFrame:
    """Count how often each top-level record field in valid fetches is present, null or absent.

    ``late_pulls`` counts pulls in which the field appears only after the first page. A reader that
    infers its schema from that page would drop the field.
    """
    # Also count every record under a null field name to get per-resource totals in the same pass.
    field_expr = (
        "explode(array_append(array_distinct(map_keys(record)), string(NULL))) AS field"
    )
    profile = materialize(
        validate_fetches(repartition_for_parsing(fetches), "map<string, string>")
        .selectExpr(
            "resource", "pull_id", "page_offset", "explode_outer(records) AS record"
        )
        .selectExpr("*", field_expr)
        .groupBy("resource", "field", "pull_id")
        .agg(
            *named_exprs(
                records="count(*)",
                nulls="count_if(record[field] IS NULL)",
                late="NOT bool_or(page_offset = 0)",
            )
        )
        .groupBy("resource", "field")
        .agg(
            *named_exprs(
                records="sum(records)",
                null_values="sum(nulls)",
                late_pulls="count_if(late)",
            )
        )
    )
    totals = profile.filter("field IS NULL").selectExpr("resource", "records AS total")
    is_declared = " OR ".join(
        f"resource = '{resource}' AND field IN {field_names}"
        for resource, field_names in DECLARED_FIELDS.items()
    )
    return skew_join(
        profile.filter("field IS NOT NULL"), totals, ["resource"]
    ).selectExpr(
        "resource",
        "field",
        f"{is_declared} AS declared",
        "records",
        "null_values",
        "total - records AS absent",
        "late_pulls",
    )

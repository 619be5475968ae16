"""Tests for the predefined corpus queries on the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from geopanel.llm import queries
from geopanel.llm.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.mark.parametrize(
    "query", [queries.top_inner_products, queries.line_dedup_report]
)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    expected = pa.table(connection.sql(queries.get_reference_sql(query.__name__)))
    assert_same_rows(query(spark, folder), expected)


@pytest.mark.parametrize(
    ("query", "table", "law"),
    [
        (
            queries.simhash_groups,
            "documents",
            "component_id <= doc_id AND len(fingerprint) = 16",
        ),
        (queries.secret_findings, "documents", "contains(spans, 'hex:') = (n_hex > 0)"),
        (
            queries.source_mix,
            "documents",
            "taken <= 2 * size AND target <= 2 * source_size",
        ),
        (queries.piece_ids, "documents", "round_trip"),
        (
            queries.archived_pages,
            "pages",
            "(record_type = 'revisit') = (refers_to IS NOT NULL)",
        ),
        (
            queries.url_verdicts,
            "pages",
            "rule IS NOT NULL OR verdict = 'allow' OR bad_rate > 0.5",
        ),
    ],
)
def test_query_preserves_row_count_and_satisfies_invariant(
    spark, folder, query, table, law
):
    counts = query(spark, folder).selectExpr("count(*)", f"count_if({law})").first()
    assert set(counts) == {read_table(spark, folder, table).count()}


def test_toxicity_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    scored = queries.toxicity_scores(spark, folder).filter("held_out")
    precision, recall = (
        scored.join(read_table(spark, folder, "labels"), "doc_id")
        .selectExpr(
            "sum(predicted * toxic) / sum(predicted)",
            "sum(predicted * toxic) / sum(toxic)",
        )
        .first()
    )
    assert precision >= 0.9 and recall >= 0.85

"""Queries that run each corpus operator with standard settings on a table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from geopanel.llm import mixing, piece_codec, toxicity, warc
from geopanel.llm.expressions import null_to_empty
from geopanel.llm.line_dedup import drop_repeated_lines
from geopanel.llm.piece_model import PieceModel
from geopanel.llm.pivot_search import PivotIndex, quantize
from geopanel.llm.secret_scan import RANDOM_KIND, RULES, scan_secrets
from geopanel.llm.simhash import find_near_duplicate_groups
from geopanel.llm.tables import read_table
from geopanel.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from geopanel.session import materialize, new_workspace_path

SOURCE_WEIGHTS = (3, 1, 2)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# A page containing any of these words counts as spam against its host.
SPAM_WORDS = ("bets", "betting", "casino", "jackpot", "pills", "viagra")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 matches by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return PivotIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.with_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        items = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", items)

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    rule_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir, "documents")
    allocation = mixing.allocate_copies(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in five or more documents and report the result per document."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC files, read them back and resolve revisit records."""
    archive_dir = new_workspace_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    records = materialize(
        warc.read_archives(spark, archive_dir).select("record_id", *columns)
    )
    return warc.resolve_revisits(records).select(*columns, "refers_to")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and verify that they decode back to its text."""
    return piece_codec.encode(
        read_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    is_spam = col("html").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    return classify_urls(pages, pages.select("url", is_spam.alias("bad")), URL_RULES)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on ``docs`` and the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_from_labels(
        docs.filter(~_is_held_out()), labels.filter(~_is_held_out())
    )


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the standard SentencePiece model from ``model_dir`` (default: ``$TOKENIZER_DIR``)."""
    return PieceModel.load(
        Path(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL reference implementation of the named query."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text(encoding="utf-8")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

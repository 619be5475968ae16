"""Corpus pipeline: filter toxic text, deduplicate lines and documents, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Null and empty texts are never
classified as toxic and form a single near-duplicate cluster, which is reduced to one row, as are
duplicate rows. Long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from geopanel.llm import mixing, piece_codec, queries, simhash, toxicity
from geopanel.llm.line_dedup import drop_repeated_lines
from geopanel.llm.tables import read_table
from geopanel.session import new_workspace_path
from geopanel.sources.store import stage_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    model = queries.train_toxicity_model(read_table(spark, sf_dir, "documents"), sf_dir)
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` where the text changed."""
    cleaned = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("given.n_chars"))
    updated_doc = (
        col("given").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_doc.alias("changed")).select("changed.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of words."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document copy as SentencePiece token IDs, with a round-trip decoding check."""
    return piece_codec.encode(
        docs, queries.load_piece_model(), verify=True, keep=("doc_id", "source")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage as Parquet.

    Pass the ``workspace`` of an interrupted run to resume after its last completed stage.
    """
    workspace = workspace or new_workspace_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        checkpoint = stage_tables(
            spark,
            f"{workspace}/{name}",
            lambda stage_fn=stage_fn, docs=docs: {
                "docs": stage_fn(spark, docs, sf_dir)
            },
            settings={"input": sf_dir},
        )
        docs = checkpoint.read("docs")
    return docs

"""Schemas and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.sources.files import escape_glob_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the Parquet file or dataset ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob_path(data_dir)}/{name}.parquet"
    )

"""Deduplicate boilerplate lines across documents, such as menus, licence notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from geopanel.llm.expressions import (
    WHITE_SPACE,
    ascii_lower,
    bind,
    document_key,
    null_to_empty,
)
from geopanel.operators.keyed import salt
from geopanel.session import materialize, repartition_for_parsing


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents and add ``n_lines`` (original count) and ``n_dropped``.

    Text is split on line feeds. Lines are normalised by trimming ASCII whitespace and lowercasing
    ASCII letters, then compared by 128-bit hash. A normalised line of at least ``min_length``
    characters found in at least ``min_documents`` documents is kept only in the document with the
    largest id.

    Only hashes are shuffled by line, and counts are salted to avoid skew from common lines. Each
    text is shuffled once, by document, to join it with the line positions to drop.

    Null or empty text counts as one empty line, and null stays null. Text becomes empty if all its
    lines are dropped. Long texts are not truncated. Rows that share an id count as one document,
    and null ids sort lowest. Empty input gives empty output, and other columns pass through.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        document_key(id_column, text_column).alias("document"),
    )
    text = col("row")[text_column]
    lines = split(null_to_empty(text), "\n")
    exploded = repartition_for_parsing(
        keyed_docs.select("document", lines.alias("lines"))
    ).select("document", posexplode("lines").alias("position", "line"))
    to_drop = _find_dropped_positions(
        materialize(_hash_lines(exploded, min_length)), min_documents
    )

    dropped = col("dropped")
    cleaned = when(dropped.isNull() | text.isNull(), text).otherwise(
        _remove_lines(lines, dropped)
    )
    result = (
        col("row")
        .withField(text_column, cleaned)
        .withField("n_lines", size(lines).cast("long"))
        .withField("n_dropped", coalesce(array_size(dropped), lit(0)).cast("long"))
    )
    return (
        keyed_docs.join(to_drop, "document", "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def _hash_lines(lines: DataFrame, min_length: int) -> DataFrame:
    """Hash each normalised line of at least ``min_length`` characters into two 64-bit columns."""
    trimmed = btrim("line", lit(WHITE_SPACE))
    keyed = lines.filter(length(trimmed) >= min_length).withColumn(
        "key", ascii_lower(trimmed)
    )
    return keyed.select(
        xxhash64("key").alias("high"),
        xxhash64(lit(1), "key").alias("low"),
        salt(lines, "document.id").alias("salt"),
        "document",
        "position",
    )


def _find_dropped_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``dropped`` line positions for each document that has lines to remove."""
    salted_key = ["high", "low", "salt"]
    line_window = Window.partitionBy("high", "low")
    # Each document has a single salt, so distinct document counts can be summed across salts.
    frequent_lines = (
        lines.select(*salted_key, "document.id")
        .repartition(*salted_key)
        .distinct()
        .groupBy(*salted_key)
        .agg(count("*").alias("documents"), F.max("id").alias("keeper"))
        .select(
            *salted_key,
            F.sum("documents").over(line_window).alias("documents"),
            F.max("keeper").over(line_window).alias("keeper"),
        )
        .filter(col("documents") >= min_documents)
    )
    return (
        lines.join(frequent_lines, salted_key)
        .filter(~col("document.id").eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("position").alias("dropped"))
    )


def _remove_lines(lines: Column, dropped_positions: Column) -> Column:
    def concat_remaining(line_array: Column) -> Column:
        remaining = array_except(
            sequence(lit(0), size(line_array) - 1), dropped_positions
        )
        return concat_ws(
            "\n", transform(remaining, lambda position: line_array[position])
        )

    return bind(lines, concat_remaining)

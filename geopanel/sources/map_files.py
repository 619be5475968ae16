"""Read maps from GeoJSON files of any size, including single files that cover a whole city.

A FeatureCollection is streamed in chunks through `geopanel.sources.json_cutter`. Its features are
then validated and parsed in parallel, and the file is accepted or rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from geopanel.functions.columns import named_exprs
from geopanel.functions.parsing import is_json
from geopanel.operators.keyed import skew_join, distinct_join_keys
from geopanel.session import fan_out, materialize
from geopanel.sources.geojson import validate_collections
from geopanel.sources.json_cutter import SKELETON_ARRAY_NO, split_documents
from geopanel.sources.tables import RawTables

# File extensions of newline-delimited formats, with one feature per line.
LINE_FORMATS = (".geojsonl", ".geojsons", ".jsonl", ".ndjson")

_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class MapFiles:
    """The source files of one map. ``read`` is called only when a stage must be built from them.

    ``read`` returns two DataFrames: the accepted features (``file_id``, ``feature_no`` and the
    ``feature`` JSON string) and the rejected files (``file_id`` and ``reason``).
    """

    origin: str
    read: Callable[[], tuple[DataFrame, DataFrame]]


def load_files_from_table(tables: RawTables, table_name: str) -> MapFiles:
    """Lazily load FeatureCollections from a table's ``body`` column."""

    def read() -> tuple[DataFrame, DataFrame]:
        offsets_expr = f"sequence(1, greatest(length(body), 1), {_CHUNK_BYTES})"
        return _parse_collections(
            tables.read(table_name)
            .withColumn("body", col("body").cast("binary"))
            .selectExpr("*", f"explode({offsets_expr}) AS start")
            .selectExpr("file_id", f"substring(body, start, {_CHUNK_BYTES}) AS chunk")
        )

    return MapFiles(f"{tables.folder}/{table_name}", read)


def load_files_from_path(spark: SparkSession, path: str) -> MapFiles:
    """Lazily load a file, directory or glob. File IDs start at 1 and follow file name order.

    If every file has an extension in `LINE_FORMATS`, the files are read as one feature per line.
    In that case, ``feature_no`` increases within each file but is not consecutive.
    """

    def read() -> tuple[DataFrame, DataFrame]:
        file_names = sorted(
            file.rsplit("/", 1)[-1] for file in spark.read.text(path).inputFiles()
        )
        if len(set(file_names)) < len(file_names):
            raise ValueError("the files of a map must have different names")
        if all(name.endswith(LINE_FORMATS) for name in file_names):
            return _parse_feature_lines(
                _add_line_positions(spark.read.text(path), file_names)
            )
        return _parse_collections(
            _reassemble_chunks(
                _add_line_positions(spark.read.text(path, lineSep="{"), file_names)
            )
        )

    return MapFiles(path, read)


def _add_line_positions(lines_df: DataFrame, file_names: list[str]) -> DataFrame:
    """Tag each line with its file ID, file size, input ``split`` and read order (``turn``)."""
    file_names_col = lit(file_names).cast("array<string>")
    return lines_df.select(
        array_position(file_names_col, col("_metadata.file_name")).alias("file_id"),
        *named_exprs(size="_metadata.file_size", split="_metadata.file_block_start"),
        *named_exprs(turn="monotonically_increasing_id()", line="value"),
    )


def _reassemble_chunks(lines_df: DataFrame) -> DataFrame:
    """Restore the order and opening braces of files read with ``{`` as the line separator."""
    window_spec = "PARTITION BY file_id ORDER BY split, turn"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    prefix = f"if(count(*) {running_window} > 1, '{{', '')"
    # A trailing opening brace produces no line, so it can only be detected from the file size.
    is_last = f"lead(turn) OVER ({window_spec}) IS NULL"
    suffix = f"if({is_last} AND sum(octet_length(line) + 1) {running_window} = size, '{{', '')"
    return lines_df.selectExpr(
        "file_id", f"binary(concat({prefix}, line, {suffix})) AS chunk"
    )


def _parse_collections(chunks_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    repartitioned_df = fan_out(split_documents(chunks_df), "file_id", "element_no")
    parts_df = materialize(repartitioned_df.withColumn("is_json", is_json("text")))
    malformed_df = (
        parts_df.filter("NOT is_json")
        .select("file_id", lit(True).alias("broken"))
        .distinct()
    )
    skeletons_df = (
        parts_df.filter(f"array_no = {SKELETON_ARRAY_NO}")
        .join(malformed_df, "file_id", "left")
        .selectExpr("file_id", "if(broken AND text IS NOT NULL, '', text) AS body")
    )
    files_df = materialize(
        validate_collections(skeletons_df).selectExpr(
            "file_id", "reason", "bigint(get(features, 0)) AS array_no"
        )
    )
    join_keys = ["file_id", "array_no"]
    features_df = skew_join(
        parts_df, distinct_join_keys(files_df, *join_keys), join_keys, "left_semi"
    ).selectExpr("file_id", "int(element_no) AS feature_no", "text AS feature")
    return features_df, files_df.filter("reason IS NOT NULL").drop("array_no")


def _parse_feature_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    feature_no_expr = (
        "split + row_number() OVER (PARTITION BY file_id, split ORDER BY turn)"
    )
    features_df = materialize(
        fan_out(lines_df.filter("trim(line) != ''"), "file_id", "split").select(
            "file_id",
            *named_exprs(feature_no=feature_no_expr, feature="line"),
            is_json("line").alias("is_json"),
        )
    )
    rejected_df = (
        features_df.filter("NOT is_json")
        .selectExpr("file_id", "'bad_json' AS reason")
        .distinct()
    )
    accepted_df = skew_join(
        features_df,
        distinct_join_keys(rejected_df, "file_id"),
        ["file_id"],
        "left_anti",
    )
    return accepted_df.drop("is_json"), rejected_df

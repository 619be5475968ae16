"""Export results for downstream tools. Each export overwrites the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import skew_join
from geopanel.plans.blocks import BLOCK
from geopanel.session import repartition_for_parsing
from geopanel.sources import geojson
from geopanel.sources.store import Store

OUTPUT_FORMATS = {"csv": "csv", "table": "parquet"}
DEFAULT_TABLE = "default"
MAP_PROPERTIES = {
    "ord": "bigint",
    "boro": "int",
    "block": "bigint",
    "boro_cd": "bigint",
    "filming_days": "bigint",
    "permits": "bigint",
    "cases_311": "bigint",
}


def save_dataset(
    df: DataFrame, store: Store, output_format: str, table_name: str | None = None
) -> DataFrame:
    """Write a DataFrame as ``"csv"`` with headers or as a Parquet ``"table"``, and read it back.

    Files are written directly to the store subdirectory named after the table.
    """
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(
            f"cannot save as {output_format!r}; choose from {sorted(OUTPUT_FORMATS)}"
        )
    table_name = table_name or DEFAULT_TABLE
    store.publish({table_name: df}, file_format=OUTPUT_FORMATS[output_format])
    return store.read(table_name)


def export_block_map(panel: DataFrame, tax_map: DataFrame, store: Store) -> DataFrame:
    """Write shapes with their block totals as newline-delimited GeoJSON and read them back."""
    totals = panel.groupBy(*BLOCK, "boro_cd").agg(
        *named_exprs(
            filming_days="count_if(permits > 0)",
            permits="sum(permits)",
            cases_311="sum(cases_311)",
        )
    )
    shapes = geojson.parse_shapes(
        repartition_for_parsing(tax_map.drop("boro_cd"))
    ).filter("polygons IS NOT NULL")
    features = geojson.to_features(
        skew_join(shapes, totals, BLOCK), geojson.SHAPE_GEOMETRY, list(MAP_PROPERTIES)
    )
    store.publish({"block_map": features}, file_format="json_lines")

    lines = geojson.read_feature_lines(store.spark, store.patterns("block_map"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in MAP_PROPERTIES.items()
    )
    return geojson.parse_shapes(geojson.parse_features(lines, schema).drop("feature"))

"""The raw input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geopanel.sources.files import escape_glob_path

# String fields published by the two open-data feeds, in source order.
CASE_FIELDS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "latitude",
    "longitude",
)
PERMIT_FIELDS = (
    "eventid",
    "eventtype",
    "startdatetime",
    "enddatetime",
    "enteredon",
    "eventagency",
    "parkingheld",
    "borough",
    "category",
    "subcategoryname",
)


def build_string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema that declares every field as a string."""
    return ", ".join(f"{field} string" for field in fields)


SCHEMAS = {
    "service_requests": f"row_id bigint, {build_string_schema(CASE_FIELDS)}",
    "film_permits": f"row_id bigint, {build_string_schema(PERMIT_FIELDS)}",
    "feed_pages": (
        "fetch_id bigint, pull_id bigint, resource string, page_offset bigint, page_size int,"
        " http_status int, fetched_at timestamp_ntz, body string"
    ),
    "street_altnames": "pdir string, sname string, stype string, sdir string, street string",
    "street_nodes": "nodeid bigint, shape struct<x: double, y: double>",
    "node_stnames": "nodeid string, stname string",
    "tax_blocks": "ord bigint, boro int, block bigint, boro_cd bigint, geometry string",
    "district_files": "file_id bigint, body string",
    "street_edges": (
        "edge_id bigint, from_node bigint, to_node bigint, stname string,"
        " line array<struct<x: double, y: double>>"
    ),
    "tax_map_files": "file_id bigint, body string",
    "intersection_files": "file_id bigint, body string",
}


@dataclass(frozen=True)
class RawTables:
    """A folder with one Parquet file or dataset, ``NAME.parquet``, per table in `SCHEMAS`."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame with its declared schema."""
        reader = self.spark.read.schema(SCHEMAS[table_name])
        return reader.parquet(f"{escape_glob_path(self.folder)}/{table_name}.parquet")

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches it.
        return reader.parquet(
            f"{escape_glob_path(self.folder)}/{{{table_name}}}.parquet"
        )

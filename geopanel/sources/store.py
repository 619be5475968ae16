"""Table storage with atomic multi-table commits.

Spark writes every change to a new folder. A small versioned JSON manifest then lists the folders
that make up each table, and readers use the latest manifest::

    STORE/_commits/000002.json
    STORE/TABLE/000002-5f3a9c1e/part-*.parquet

External tools do not read the manifest. For them, `Store.publish` puts a table directly in
``STORE/TABLE`` and keeps its previous versions in ``STORE/_versions/TABLE``.

A job that fails while Spark is writing leaves the committed state unchanged. Files are never
overwritten or deleted; `Store.unused_folders` lists what can be cleaned up. A store supports only
one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geopanel.session import new_workspace_path, run_concurrently
from geopanel.sources.files import HadoopDirectory, escape_glob_path

FORMATS = {
    "parquet": {"format": "parquet"},
    "json_lines": {"format": "json", "ignoreNullFields": "false"},
    "json_files": {
        "format": "json",
        "ignoreNullFields": "false",
        "maxRecordsPerFile": "1",
    },
    "csv": {
        "format": "csv",
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

Tables = Mapping[str, DataFrame]

_LOG = logging.getLogger(__name__)
_VERSIONS = "_versions"
_PUBLISHED_MARKER = "_PUBLISHED"


class MissingTableError(LookupError):
    """A table was read before any job had committed it."""


class Store:
    """A folder of named tables and the key-value metadata (notes) committed with them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = HadoopDirectory(spark, self.path)
        self._number = 0
        self._listing: dict[str, Any] = {"tables": {}, "notes": {}}

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest committed value of a metadata key."""
        return self._current()["notes"].get(key, default)

    def has(self, table: str) -> bool:
        """Return whether the table has ever been committed."""
        return table in self._current()["tables"]

    def folders(self, table: str) -> list[str]:
        """Return the folders that contain the table's current data files."""
        entry = self._current()["tables"].get(table, {"folders": []})
        return [f"{self.path}/{folder}" for folder in entry["folders"]]

    def patterns(self, table: str) -> list[str]:
        """Return the table's `folders`, with glob characters escaped for Spark readers."""
        return [escape_glob_path(folder) for folder in self.folders(table)]

    def unused_folders(self, table: str) -> list[str]:
        """Return the table's folders that were superseded, or orphaned by a failed job."""
        active_paths = set(self.folders(table))

        def find_unused(folder: str) -> list[str]:
            path = f"{self.path}/{folder}"
            if path in active_paths:
                return []
            if folder not in roots and not any(
                active.startswith(f"{path}/") for active in active_paths
            ):
                return [path]
            children = (
                name for name in self._files.names(folder) if not name.startswith("_")
            )
            return [
                unused
                for name in children
                for unused in find_unused(f"{folder}/{name}")
            ]

        roots = (table, f"{_VERSIONS}/{table}")
        return sorted(unused for root in roots for unused in find_unused(root))

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the next commit, relative to the store."""
        if not re.fullmatch(r"[^\W_][\w-]*", name):
            raise ValueError(f"{name!r} is not a plain name for a table")
        return f"{name}/{self._number + 1:06d}-{uuid.uuid4().hex[:8]}"

    def read(
        self, table: str, last: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a committed table, optionally only its ``last`` folders or partitions ``parts``."""
        if not self.has(table):
            raise MissingTableError(
                f"no table {table!r} has been committed in {self.path}"
            )
        entry = self._listing["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        folders = self.patterns(table)[-last:] if last else self.patterns(table)
        if parts is not None:
            folders = [
                folder for folder in folders if _parse_partition_value(folder) in parts
            ]
        df = self.spark.read.load(folders, schema=schema, **FORMATS[entry["format"]])
        return df.drop(entry["split_by"]) if entry.get("split_by") else df

    def commit(
        self,
        *,
        replace: Tables | None = None,
        append: Tables | None = None,
        notes: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
        absorbing: int = 0,
        split_by: Mapping[str, str] | None = None,
    ) -> None:
        """Write the tables concurrently, then commit them and ``notes`` in a single manifest.

        Appended rows replace their table's last ``absorbing`` folders. ``split_by`` maps a table
        to its partition column, which is dropped from the schema. An appended partition replaces
        any existing partition with the same value.
        """
        append = append or {}
        entries = self._write(
            {**(replace or {}), **append}, file_format, split_by or {}
        )
        for table, entry in entries.items():
            existing_entry = (
                self._listing["tables"].get(table) if table in append else None
            )
            if existing_entry:
                _validate_append_schema(table, existing_entry, entry)
            existing_folders, (folder,) = (
                existing_entry["folders"] if existing_entry else []
            ), entry["folders"]
            if entry["split_by"]:
                partitions = [
                    f"{folder}/{name}"
                    for name in self._files.names(folder)
                    if "=" in name
                ]
                entry["folders"] = list(
                    {
                        _parse_partition_value(path): path
                        for path in existing_folders + partitions
                    }.values()
                )
            else:
                entry["folders"] = [*existing_folders[: -absorbing or None], folder]
        self._list(entries, notes)

    def publish(
        self,
        tables: Tables,
        *,
        notes: Mapping[str, Any] | None = None,
        file_format: str = "parquet",
        split_by: Mapping[str, str] | None = None,
    ) -> None:
        """Replace tables at fixed paths, where external readers see only the latest version.

        All tables are staged first. Each is then swapped with its previous version using two
        renames, and is unavailable between them. If a target folder was not written by this
        library, it is left in place and `FileExistsError` is raised.
        """
        for table in tables:
            is_managed = self.has(table) or self._files.exists(
                f"{table}/{_PUBLISHED_MARKER}"
            )
            if not is_managed and self._files.exists(table):
                raise FileExistsError(
                    f"{self.path}/{table} was not written by this library"
                )
        entries = self._write(tables, file_format, split_by or {}, f"{_VERSIONS}/")
        for table, entry in entries.items():
            (staging_folder,), entry["folders"] = entry["folders"], [table]
            self._files.publish(f"{staging_folder}/{_PUBLISHED_MARKER}", "")
            if self._files.exists(table):
                self._files.rename(table, f"{staging_folder}-predecessor")
            self._files.rename(staging_folder, table)
        self._list(entries, notes)

    def _write(
        self,
        tables: Tables,
        file_format: str,
        split_by: Mapping[str, str],
        prefix: str = "",
    ) -> dict[str, dict[str, Any]]:
        """Write each table to a new folder and return the manifest entries."""
        if file_format not in FORMATS:
            raise ValueError(
                f"cannot write {file_format!r}; choose from {sorted(FORMATS)}"
            )
        self._current()
        entries, writes = {}, []
        for table, df in tables.items():
            folder, partition_col = prefix + self.new_folder(table), split_by.get(table)
            schema = StructType(
                [field for field in df.schema if field.name != partition_col]
            )
            entries[table] = {
                "format": file_format,
                "schema": schema.jsonValue(),
                "split_by": partition_col,
                "folders": [folder],
            }
            options = {"partitionBy": partition_col, **FORMATS[file_format]}
            writes.append(partial(df.write.save, f"{self.path}/{folder}", **options))
        run_concurrently(self.spark, *writes)
        return entries

    def _list(
        self, entries: Mapping[str, Any], notes: Mapping[str, Any] | None
    ) -> None:
        manifest = {
            "tables": {**self._listing["tables"], **entries},
            "notes": {**self._listing["notes"], **(notes or {})},
        }
        manifest_json = json.dumps(manifest, indent=1, default=str)
        self._files.publish(_get_manifest_path(self._number + 1), manifest_json)

    def _current(self) -> dict[str, Any]:
        """Return the latest manifest, using exponential search to stay fast on long histories."""
        version, step = self._number, 1
        while step:
            if self._files.exists(_get_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._listing = json.loads(self._files.read(_get_manifest_path(version)))
            self._number = version
        return self._listing


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared workspace."""
    return Store(spark, new_workspace_path(spark))


def stage_tables(
    spark: SparkSession,
    path: str,
    build_tables: Callable[[], Tables],
    *,
    settings: Mapping[str, Any] | None = None,
    refresh: bool = False,
    file_format: str = "parquet",
) -> Store:
    """Return a store with the output of ``build_tables``, calling it only when needed.

    Tables from a completed run with the same settings are reused unless ``refresh`` is set.
    Formats other than Parquet are intended for external tools, so they use `Store.publish`.
    """
    store = Store(spark, path)
    notes = {"settings": json.dumps(settings or {}, sort_keys=True, default=str)}
    if not refresh and store.note("settings") == notes["settings"]:
        _LOG.info("reusing %s", path)
        return store
    _LOG.info("building %s", path)
    if file_format == "parquet":
        store.commit(replace=build_tables(), notes=notes)
    else:
        store.publish(build_tables(), notes=notes, file_format=file_format)
    return store


def _get_manifest_path(version: int) -> str:
    return f"_commits/{version:06d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _validate_append_schema(
    table: str, existing: Mapping[str, Any], new: Mapping[str, Any]
) -> None:
    def describe_entry(entry: Mapping[str, Any]) -> str:
        return (
            f"{entry['format']} {StructType.fromJson(entry['schema']).simpleString()}"
        )

    if describe_entry(existing) != describe_entry(new):
        raise ValueError(
            f"cannot append {describe_entry(new)} to {table}, which is {describe_entry(existing)}"
        )

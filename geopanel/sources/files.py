"""Utilities for small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class HadoopDirectory:
    """File operations relative to a base directory, using the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._folder = base_dir
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(base_dir).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def names(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it is missing."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(name))
        ]

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._path(name), self._path(new_name)
        ):
            raise FileExistsError(
                f"another writer has published {self._folder}/{new_name}"
            )

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically via a temporary file, failing if the destination exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _path(self, name: str):
        return self._path_class(f"{self._folder}/{name}")

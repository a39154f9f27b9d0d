"""Marker files and directory listings on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, *parts: str) -> Any:
        return self._hadoop_path(join_path(self.path, *parts))

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._system.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding hidden ones."""
        if not self._system.exists(self._locate()):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate())
        )
        return sorted(name for name in entry_names if not name.startswith("."))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_marker(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON marker file."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_marker(self, name: str, content: dict[str, Any]) -> None:
        """Create a marker file atomically. Existing markers are never overwritten."""
        temp_path = self._locate(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(
                f"another job has written {join_path(self.path, name)}"
            )

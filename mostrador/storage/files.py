"""Directory listings and small control files, on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_same_location(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same file or directory."""
    (first_fs, first_path), (second_fs, second_path) = resolve_hadoop_path(
        spark, first
    ), resolve_hadoop_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a fingerprint that changes when the file or directory at ``path`` is overwritten or appended to."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{fs.makeQualified(hadoop_path).toString()}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"


class Journal:
    """An append-only directory of numbered JSON entries. Entries are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        names = [
            name for name in list_directory(spark, folder) if name.endswith(".json")
        ]
        self.length = int(names[-1].removesuffix(".json")) + 1 if names else 0
        self.latest: dict[str, Any] | None = self._read(names[-1]) if names else None

    def append(self, entry: dict[str, Any]) -> None:
        """Append the next entry, failing if a concurrent writer has appended since this journal was opened."""
        fs, final_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{self.length:010d}.json"
        )
        _, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise RuntimeError(f"another run is writing to {self._folder}")
        self.length += 1
        self.latest = entry

    def _read(self, name: str) -> dict[str, Any]:
        fs, hadoop_path = resolve_hadoop_path(self._spark, f"{self._folder}/{name}")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

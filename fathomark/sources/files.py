"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any output path already exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


class TemporaryFolder:
    """A uniquely named temporary directory under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._system, self._location = _get_filesystem_and_path(
            spark, f"{parent}/fathomark-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path: str = self._system.makeQualified(self._location).toString()

    def remove_now(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class CreatedPathTracker:
    """Tracks the paths created through this instance, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn(path)` and track the path, which must not already exist."""
        require_absent(self._spark, path)
        write_fn(path)
        self._made.add(path)

    def remove_all_but(self, retained_paths: Iterable[str]) -> None:
        for path in self._made.difference(retained_paths):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_staging_path(path: str) -> str:
    """Return a unique staging path in the same directory as `path`."""
    return f"{path}.{uuid.uuid4().hex}.draft"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename `staging_path` to `path`; fail if the destination already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, staging_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} already exists")


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically via a staging path; fail if it already exists."""
    staging_path = make_staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)

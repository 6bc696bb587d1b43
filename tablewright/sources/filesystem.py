"""Small-file operations that Spark has no Python API for.

These use the Hadoop FileSystem API, so they work on any file system the session can write tables to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, resolved against the session's default file system."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, unescaped path that Spark readers and SQL statements expect."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark readers match the location literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI, resolved through mount tables if the path exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    if not filesystem.exists(path):
        return qualified(spark, location)
    return filesystem.resolvePath(path).toUri().toASCIIString()


def iter_entries(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, bool, int, int]]:
    """Lazily list a folder as (name, is directory, size, modification time in microseconds)."""
    filesystem, path = _get_fs_and_path(spark, folder)
    statuses = filesystem.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        mtime_micros = 1000 * status.getModificationTime()
        yield status.getPath().getName(), status.isDirectory(), status.getLen(), mtime_micros


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = _get_fs_and_path(spark, location)
    filesystem.mkdirs(path)


def read_head(spark: SparkSession, uri: str, most_bytes: int = 2**16) -> bytes:
    """Read up to ``most_bytes`` bytes from the start of the file at a fully qualified URI."""
    return _read(spark, spark._jvm.java.net.URI(uri), most_bytes)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    return _read(spark, location, 2**31 - 1).decode()


def _read(spark: SparkSession, location, most_bytes: int) -> bytes:
    filesystem, path = _get_fs_and_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readNBytes(most_bytes))
    finally:
        stream.close()


def commit_path(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a staged file or folder to its final path, failing if that path already exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    if filesystem.exists(path) or not filesystem.rename(
        _get_fs_and_path(spark, draft)[1], path
    ):
        raise FileExistsError(f"{location} was written by another job")


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    filesystem, path = _get_fs_and_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file atomically, failing if it already exists."""
    staging_path = f"{location}.{uuid4().hex}.draft"
    write_file(spark, staging_path, content)
    commit_path(spark, staging_path, location)


class TemporaryFolder:
    """A randomly named folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/tablewright-{uuid4().hex}"
        self._filesystem, self._path = _get_fs_and_path(spark, self.location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)

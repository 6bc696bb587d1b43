"""Read binary files into DataFrame rows and write rows out as files.

Spark's binary file source is read-only and skips empty files and names that start with a dot or an
underscore. Tasks therefore read and write the files through PyArrow, which supports mounted file
systems, HDFS and the common object stores. Paths are relative to a base ``folder``.
"""

from __future__ import annotations

import posixpath
import re
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources import filesystem

BYTES_PER_BATCH = 16 * 1024**2


def _to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI for PyArrow: map s3a/s3n to s3 and escape non-ASCII characters."""
    return quote(re.sub(r"\As3[an]:", "s3:", uri), safe=punctuation)


def task_uri(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to a URI that tasks can open with PyArrow."""
    return _to_arrow_uri(filesystem.resolve_uri(spark, location))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for ``uri``."""
    return FileSystem.from_uri(_to_arrow_uri(uri))


def is_task_accessible(uri: str) -> bool:
    """Return whether tasks can open the file at ``uri`` without Hadoop."""
    try:
        fs, path = resolve_filesystem(uri)
        return fs.get_file_info(path).type == FileType.File
    except (pa.ArrowException, OSError):
        return False


def file_size(spark: SparkSession, folder: str, path: Column) -> Column:
    """Return the size in bytes of the file at ``path``, or null if it does not exist."""
    uri = task_uri(spark, folder)

    @F.arrow_udf("long")
    def get_sizes(paths: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(uri)
        file_infos = fs.get_file_info([f"{root}/{name}" for name in paths.to_pylist()])
        return pa.array([info.size for info in file_infos], pa.int64())

    return get_sizes(path)


def with_content(df: DataFrame, folder: str) -> DataFrame:
    """Add a binary ``content`` column read from each row's ``path``; null if the path is null."""
    uri = task_uri(df.sparkSession, folder)

    def read_partition(batches):
        fs, root = FileSystem.from_uri(uri)

        def read_file(path):
            with fs.open_input_file(f"{root}/{path}") as file:
                return file.read()

        for batch in batches:
            buffer, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                buffer.append(None if path is None else read_file(path))
                buffered_bytes += len(buffer[-1] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    chunk = batch.slice(end - len(buffer), len(buffer))
                    yield chunk.append_column("content", pa.array(buffer, pa.binary()))
                    buffer, buffered_bytes = [], 0

    return df.mapInArrow(
        read_partition, StructType([*df.schema]).add("content", "binary")
    )


def write_binary_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` and return the number of files written.

    Each file is staged in the root of ``folder`` and moved into place once complete, so task
    retries are idempotent and an interrupted task leaves no partial file at a target path.
    """
    filesystem.make_folder(files.sparkSession, folder)
    uri = task_uri(files.sparkSession, folder)

    def write_partition(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of the target folder")
                target_path = f"{root}/{path}"
                staging_path = f"{root}/.{uuid4().hex}.draft"
                fs.create_dir(posixpath.dirname(target_path))
                with fs.open_output_stream(staging_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(staging_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = files.select("path", "content").mapInArrow(
        write_partition, "files long"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0

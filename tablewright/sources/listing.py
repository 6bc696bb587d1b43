"""List directories of any size, including empty files and names starting with a dot or underscore.

Spark's built-in listing skips those files and holds all names in one process. This module never
holds a full listing in memory: it paginates each directory and writes the pages to shared storage.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright import tasks
from tablewright.operators.joins import union_all
from tablewright.session import shuffle_partitions
from tablewright.sources import filesystem
from tablewright.sources.binary_files import resolve_filesystem, task_uri
from tablewright.sources.scratch import materialize_with_metrics, scratch_folder
from tablewright.sources.tables import literal_table

ENTRY_COLUMNS = (
    "path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz"
)
PAGE_ENTRIES = 50_000


def list_in_pages(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Return a folder's direct children as ``ENTRY_COLUMNS``, along with its subfolder count.

    Uses the Hadoop API, which paginates listings on HDFS and object stores.
    """
    schema = StructType.fromDDL(ENTRY_COLUMNS)
    location = scratch_folder(spark, "listing")
    filesystem.make_folder(spark, location)
    subfolder_count = 0
    for page in batched(filesystem.iter_entries(spark, folder), PAGE_ENTRIES):
        entries = pa.table([*map(list, zip(*page))], to_arrow_schema(schema))
        spark.createDataFrame(entries, schema).coalesce(1).write.mode("append").parquet(
            location
        )
        subfolder_count += sum(is_folder for _, is_folder, *_ in page)
    return spark.read.schema(schema).parquet(location), subfolder_count


def _scan_folder(uri: str, parent: str) -> Iterator[tuple]:
    """Yield (name, is_folder, size, mtime in microseconds) for each entry. Runs on an executor."""
    fs, root = resolve_filesystem(uri)
    if isinstance(fs, LocalFileSystem):
        with os.scandir(posixpath.join(root, parent)) as entries:
            for entry in entries:
                status = entry.stat(follow_symlinks=entry.is_file())
                size = status.st_size if entry.is_file() else None
                yield entry.name, entry.is_dir(), size, status.st_mtime_ns // 1000
    else:
        for entry in fs.get_file_info(FileSelector(posixpath.join(root, parent))):
            is_folder = entry.type == FileType.Directory
            yield entry.base_name, is_folder, entry.size, (entry.mtime_ns or 0) // 1000


def _iter_entry_pages(
    uri: str, page_entries: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for parent in (path for batch in batches for path in batch["path"].to_pylist()):
        for page in batched(_scan_folder(uri, parent), page_entries):
            names, *metadata_columns = zip(*page)
            yield [posixpath.join(parent, name) for name in names], *metadata_columns


def _list_in_tasks(uri: str, parents: DataFrame, count: int) -> tuple[DataFrame, int]:
    """List ``count`` parent folders in parallel and return their entries and subfolder count."""
    partitioned_df = parents.repartition(
        min(count, shuffle_partitions(parents.sparkSession)), "path"
    )
    entries_df = tasks.map_partitions(
        partitioned_df, partial(_iter_entry_pages, uri, PAGE_ENTRIES), ENTRY_COLUMNS
    )
    materialized_df, metrics = materialize_with_metrics(
        entries_df, subfolders=F.count_if("is_folder")
    )
    return materialized_df, metrics["subfolders"]


def list_files(
    spark: SparkSession, folder: str, at_any_depth: bool = True
) -> DataFrame:
    """Return the relative ``path``, ``size_bytes`` and ``modified_at`` (UTC) of each file.

    Hadoop does not paginate listings on mounted file systems, so those are listed by a task that
    calls the operating system directly. Subfolders are also listed in tasks, breadth-first.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = task_uri(spark, folder)
    if uri.startswith("file:"):
        level_df, subfolder_count = _list_in_tasks(
            uri, literal_table(spark, [[""]], "path string"), 1
        )
    else:
        level_df, subfolder_count = list_in_pages(spark, folder)
    level_dfs = [level_df]
    while subfolder_count and at_any_depth:
        level_df, subfolder_count = _list_in_tasks(
            uri, level_df.where("is_folder").select("path"), subfolder_count
        )
        level_dfs.append(level_df)
    return union_all(level_dfs).where("NOT is_folder").drop("is_folder")

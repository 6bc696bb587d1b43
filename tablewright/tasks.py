"""Run Python and NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tablewright
from tablewright.sources import filesystem
from tablewright.sources.scratch import shared_root

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

# Target number of bytes and array elements to convert to Python objects at a time.
SLICE_SIZE = 2**21

_apps_with_library: set[str] = set()
_library_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    package_dir = Path(tablewright.__file__).parent
    sc = spark.sparkContext
    with _library_lock:
        if sc.applicationId in _apps_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        temp_dir = filesystem.TemporaryFolder(spark, shared_root(spark)).location
        zip_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
        filesystem.write_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualified(spark, zip_path))
        _apps_with_library.add(sc.applicationId)


def slice_batches(batches: Batches, target_size: int = SLICE_SIZE) -> Batches:
    """Split batches into slices that exceed ``target_size`` by at most one row."""
    for batch in batches:
        row_sizes = np.full(len(batch), 64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
        starts = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // target_size, return_index=True
        )[1]
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema_ddl: str
) -> DataFrame:
    """Map each partition with ``func``, which yields ``schema_ddl`` columns as lists or arrays."""
    distribute_library(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in filter(None, func(batches)):
            arrays = [
                pa.array(*column)
                for column in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(df: DataFrame, func: Callable[..., tuple], schema_ddl: str) -> DataFrame:
    """Call ``func`` with each row's values to produce a row matching ``schema_ddl``."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield list(zip(*(func(*row) for row in iter_rows(batch))))

    return map_partitions(df, process_partition, schema_ddl)

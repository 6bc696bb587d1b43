"""List input files and preserve row order in files that have no row number column."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.functions.numbers import number_array
from tablewright.operators.ordering import compute_range_bounds
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize

# Spark uses five-digit part numbers in output file names.
MAX_ORDERED_FILES = 100_000
# monotonically_increasing_id stores the row offset in this many low bits, below the partition ID.
ROW_BITS = 33
# A task buffers this many bytes of rows before partitioning them by output file.
BATCH_BUFFER_BYTES = 2**24

# A file, folder or glob pattern, or a list of those.
Paths = str | list[str]


class InputFiles:
    """The files that Spark would read from a path, and how it would split them.

    ``listing`` has each file's ``uri``, its ``name`` for sorting, its ``length``, its modification
    time in UTC as ``received_at``, and its ``content``, which is read only when selected.
    """

    def __init__(self, spark: SparkSession, path: Paths):
        uri = F.col("_metadata.file_path")
        modified_at = F.col("modificationTime").cast("timestamp_ntz")
        self.path = path
        self.listing = spark.read.load(path, "binaryFile").select(
            uri.alias("uri"),
            # Decode the URI, since percent-encoding would change the sort order.
            F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))).alias("name"),
            "length",
            F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
            "content",
        )
        aggregations = F.min("uri"), F.count("*"), F.sum("length"), F.max("length")
        self.first_uri, num_files, total_bytes, max_bytes = self.listing.agg(
            *aggregations
        ).first()

        sql_conf = spark._jsparkSession.sessionState().conf()
        open_cost = sql_conf.filesOpenCostInBytes()
        cores = spark.sparkContext.defaultParallelism
        total_cost = (total_bytes or 0) + num_files * open_cost
        self.split_bytes = min(
            sql_conf.filesMaxPartitionBytes(), max(open_cost, total_cost // cores, 1)
        )
        self.largest_bytes = max_bytes or 0
        num_splits = num_files + (total_bytes or 0) // self.split_bytes
        self.tasks = max(
            min(
                num_splits,
                max(ceil(total_cost / max(self.split_bytes, open_cost)), cores),
            ),
            1,
        )

    def pinned_session(self) -> SparkSession:
        """Return a cloned session whose file splits stay the same even if cores are lost."""
        spark = self.listing.sparkSession
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
        return cloned_session


def _coalesce_batches(batches: tasks.Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BATCH_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compress_blocks(
    order: str, cuts: list[float], batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Range-partition rows into compressed Parquet blocks, each tagged with its output file ID."""
    for table in _coalesce_batches(batches):
        sort_keys = table[order].cast(pa.float64(), safe=False).fill_null(-inf)
        file_ids = np.searchsorted(cuts, sort_keys.to_numpy())
        table = table.take(np.argsort(file_ids, kind="stable"))
        unique_ids, row_counts = np.unique(file_ids, return_counts=True)
        for file_id, row_count, end in zip(
            unique_ids.tolist(), row_counts, np.cumsum(row_counts)
        ):
            block = pa.BufferOutputStream()
            pq.write_table(table[end - row_count : end], block, compression="zstd")
            yield [file_id], [block.getvalue().to_pybytes()]


def _decompress_blocks(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for block in (block for batch in batches for block in batch["block"]):
        for record_batch in pq.ParquetFile(block.as_buffer()).iter_batches(
            use_threads=False
        ):
            yield record_batch.columns


def sort_for_write(df: DataFrame, order: str) -> DataFrame:
    """Range-partition and sort by ``order`` so output files preserve it, then drop the column.

    ``order`` must be numeric. Rows are shuffled as compressed columnar blocks, since a row-based
    shuffle would take about as much space as the text files themselves.
    """
    num_files = min(max(shuffle_partitions(df.sparkSession), 2), MAX_ORDERED_FILES)
    range_bounds = compute_range_bounds(df, F.col(order), num_files)
    blocks_df = tasks.map_partitions(
        df, partial(_compress_blocks, order, range_bounds), "file int, block binary"
    )
    partitioned_df = blocks_df.repartitionById(len(range_bounds) + 1, "file")
    decompressed_df = tasks.map_partitions(
        partitioned_df, _decompress_blocks, df.schema.toDDL()
    )
    return decompressed_df.sortWithinPartitions(order).drop(order)


def number_in_file_order(
    scan_df: DataFrame, output_column: str, offset: int = 0
) -> DataFrame:
    """Materialize a scan and add consecutive row numbers starting at ``offset + 1``.

    The scan's partitions must be in file order. Rows are not shuffled or joined, and only one
    count per partition is collected to the driver.
    """
    df = materialize(
        scan_df.withColumn("_position", F.monotonically_increasing_id()),
        codec=HIGH_COMPRESSION_CODEC,
    )
    partition_id = F.shiftright("_position", ROW_BITS)
    row_index = F.col("_position") % 2**ROW_BITS
    row_counts = dict(df.groupBy(partition_id).count().collect())
    sizes = (row_counts.get(index, 0) for index in range(max(row_counts, default=0)))
    partition_start = F.get(
        number_array(accumulate(sizes, initial=offset + 1), "long"),
        partition_id.cast("int"),
    )
    return df.select((partition_start + row_index).alias(output_column), "*").drop(
        "_position"
    )

"""Ingest batches of files from an inbox directory into a database, atomically and exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.sources import filesystem
from tablewright.sources.database import Database, Table, Transaction
from tablewright.sources.scratch import short_lived

# Do not set maxFilesPerTrigger or maxBytesPerTrigger. Spark would split a published directory
# across micro-batches by file modification time, but the jobs' logic depends on row order.
FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": True,
    # By default, Spark ignores files more than a week older than the newest one.
    "maxFileAge": "36500d",
}

BATCHES_BETWEEN_COMPACTIONS = 256

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def write_parquet(rows: DataFrame, folder: str) -> None:
    """Write rows to a new directory of Parquet files."""
    rows.write.parquet(folder)


def publish_to_inbox(
    rows: DataFrame,
    inbox: str,
    name: str,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> None:
    """Publish rows to an inbox as one directory, visible to streams only once fully written."""
    staging_path = f"{inbox}/_{name}-{uuid4().hex}"
    write(rows, staging_path)
    filesystem.commit_path(rows.sparkSession, staging_path, f"{inbox}/{name}")


def read_folder_stream(
    spark: SparkSession, folder: str, columns: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files under ``folder`` as a stream, using the DDL schema ``columns``.

    Each micro-batch contains all files published since the previous one.
    """
    reader = spark.readStream.format(file_format).schema(columns)
    return reader.options(**FILE_STREAM_OPTIONS).load(folder)


def start(
    stream_df: DataFrame,
    database: Database,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    tables_to_compact: Sequence[Table],
    every: str | None = None,
    after_commit: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` in one database transaction per micro-batch.

    The batch ID is committed with the batch's writes. If the job stops before Spark checkpoints
    the batch, the replay finds the ID and writes nothing. The checkpoint is stored inside the
    database directory so that the two stay together. ``tables_to_compact`` gain a directory with
    each batch, so their recent directories are compacted periodically.

    If ``every`` is a trigger interval, such as '1 minute', the query keeps running. Otherwise it
    processes the available files and stops. ``after_commit`` runs after each commit and each
    replay, so it must be idempotent.
    """
    last_batch_key = f"last_batch_of_{name}"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived(database.spark), database.transaction() as transaction:
            if batch_id > transaction.marks.get(last_batch_key, -1):
                process_batch(transaction, batch_df)
                transaction.marks[last_batch_key] = batch_id
        if after_commit:
            with short_lived(database.spark):
                after_commit()
        if (batch_id + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
            database.compact(*tables_to_compact)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", f"{database.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_file_path_stream(
    inbox: str,
    database: Database,
    name: str,
    process_files: Callable[[Transaction, list[str]], object],
    tables_to_compact: Sequence[Table],
    every: str | None = None,
    after_commit: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Like ``start``, but pass the paths of each batch's non-empty files to ``process_files``.

    The callback reads the files itself, so it can split one large CSV or XML file across many
    tasks, which Spark's built-in sources cannot. Only the paths are collected to the driver, where
    Spark already holds that list for each batch.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if paths := [filesystem.escape_glob(file.path) for file in batch_df.collect()]:
            process_files(transaction, paths)

    paths_df = read_folder_stream(
        database.spark, inbox, BINARY_FILE_SCHEMA, "binaryFile"
    ).select("path")
    return start(
        paths_df, database, name, process_batch, tables_to_compact, every, after_commit
    )

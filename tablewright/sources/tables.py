"""Input tables and literal lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.mutations import conform_to_schema
from tablewright.session import estimated_bytes

# Spark's default lower and upper bounds on the partition size of a file scan, in bytes.
MIN_SCAN_TASK_BYTES = 4 * 1024**2
MAX_SCAN_TASK_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_if_needed(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work if it would leave cores idle.

    Small tables are scanned by few tasks and large tables by many. In between, parallelism depends
    on the files' row groups, so the non-empty partitions are counted.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_core = estimated_bytes(df) / num_cores
    if MIN_SCAN_TASK_BYTES <= bytes_per_core < MAX_SCAN_TASK_BYTES:
        leaves_cores_idle = (
            2 * df.select(F.spark_partition_id()).distinct().count() <= num_cores
        )
    else:
        leaves_cores_idle = bytes_per_core < MIN_SCAN_TASK_BYTES
    return df.repartition(num_cores, unique_column) if leaves_cores_idle else df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a lookup table from literal rows and a DDL schema string.

    The rows are embedded in the query plan, so Spark knows their size and starts no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.table([list(column) for column in zip(*rows)], schema.names)
    return conform_to_schema(spark.createDataFrame(arrow_table), schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

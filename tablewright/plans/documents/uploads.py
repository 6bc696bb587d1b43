"""Read and write uploads as folders of files.

The readers return each upload's metadata and file ``path`` without opening the uploaded files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.documents import naming
from tablewright.plans.documents.schema import UPLOAD_METADATA_SCHEMA
from tablewright.session import shuffle_partitions, run_concurrently
from tablewright.sources.binary_files import file_size, write_binary_files
from tablewright.sources.listing import list_files


def write_delivery(uploads: DataFrame, folder: str) -> None:
    """Write uploads as files in hash-sharded subfolders, with a Parquet manifest of metadata."""
    shard = F.pmod(
        F.xxhash64("upload_id"), F.lit(shuffle_partitions(uploads.sparkSession))
    )
    with_paths = uploads.withColumn(
        "path", F.format_string("files/%d/%d.pdf", shard, "upload_id")
    )
    manifest = with_paths.withColumn("size_bytes", F.length("content")).drop("content")
    run_concurrently(
        uploads.sparkSession,
        lambda: write_binary_files(with_paths.filter("content IS NOT NULL"), folder),
        lambda: manifest.write.parquet(f"{folder}/manifest"),
    )


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read a delivery's manifest. ``path`` is null if the file is missing or has the wrong size."""
    manifest_schema = f"{UPLOAD_METADATA_SCHEMA}, path string, size_bytes int"
    manifest = spark.read.schema(manifest_schema).parquet(f"{folder}/manifest")
    size_matches = file_size(spark, folder, F.col("path")) == F.col("size_bytes")
    return manifest.withColumn("path", F.when(size_matches, F.col("path"))).drop(
        "size_bytes"
    )


def read_named_reports(spark: SparkSession, folder: str) -> DataFrame:
    """List ``<customer>.<year>.<quarter>.pdf`` files as uploads, timestamped by modification time.

    The ID is a hash of path, modification time and size, so it is stable across reads. Files
    that do not match the naming pattern get an empty key and are quarantined on ingestion.
    """
    file_name = F.substring_index("path", "/", -1)
    return list_files(spark, folder).select(
        F.xxhash64("path", "modified_at", "size_bytes").alias("upload_id"),
        F.col("modified_at").alias("uploaded_at"),
        *naming.parse_report_key(file_name),
        F.when(F.col("size_bytes").isNotNull(), F.col("path")).alias("path"),
    )

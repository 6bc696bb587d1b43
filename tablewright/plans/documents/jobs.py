"""Jobs that ingest reports into the report store, query them and export them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import anti_join, find_matching_stored_rows, union_all
from tablewright.operators.ranking import keep_first
from tablewright.plans.documents import naming, schema
from tablewright.plans.documents.schema import (
    REPORT_KEY,
    REPORTS,
    UPLOAD_LOG,
    UPLOAD_REJECTS,
)
from tablewright.session import shuffle_partitions, run_concurrently
from tablewright.sources import filesystem
from tablewright.sources.binary_files import with_content, write_binary_files
from tablewright.sources.database import Database, Transaction
from tablewright.sources.ledger import get_existing_rows
from tablewright.sources.listing import list_files
from tablewright.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MIN_FILES_PER_TASK = 500


def repartition_for_file_reads(df: DataFrame, num_files: int, *order: str) -> DataFrame:
    """Range-partition a file listing by file count, since row size does not reflect read cost."""
    num_partitions = min(
        num_files // MIN_FILES_PER_TASK + 1, shuffle_partitions(df.sparkSession)
    )
    return df.repartitionByRange(num_partitions, *order)


def merge_uploads(
    transaction: Transaction, uploads: DataFrame, folder: str | None = None
) -> int:
    """Upsert the latest upload per report key, log valid uploads and quarantine invalid ones.

    Deduplication uses metadata only; content is then loaded for the latest and rejected uploads.
    A ``content`` column is shuffled at most once. If ``folder`` is given, the uploads have a
    ``path`` column instead, and each file is read by the task that writes it to the store.
    """
    transaction.create(*schema.STORE_TABLES)
    existing_dfs = (
        get_existing_rows(transaction, table, uploads)
        for table in (UPLOAD_LOG, UPLOAD_REJECTS)
    )
    processed_ids = union_all([df.select("upload_id") for df in existing_dfs])
    reason = naming.rejection_reason("content" if folder is None else "path")
    validated = uploads.withColumn("reason", reason)
    new_uploads = anti_join(validated.drop("content"), processed_ids, ["upload_id"])
    partition_cols = naming.partition(F.col("report_year"), F.col("report_quarter"))
    partition_aggs = {
        name: F.array_join(F.collect_set(value), ",")
        for name, value in partition_cols.items()
    }
    metadata, metrics = materialize_with_metrics(
        new_uploads.distinct(),
        uploads=F.count("*"),
        rejects=F.count("reason"),
        **partition_aggs,
    )
    stored_reports = transaction.read(
        REPORTS, **{name: metrics[name].split(",") for name in partition_aggs}
    )
    stored_metadata = UPLOAD_LOG.own_columns(stored_reports)

    def load_content(
        selected: DataFrame, source: DataFrame, max_files: int
    ) -> DataFrame:
        if folder is None:
            return source.join(selected, "upload_id", "left_semi").dropDuplicates(
                ["upload_id"]
            )
        range_cols = ("report_year", "report_quarter", "upload_id")
        return with_content(
            repartition_for_file_reads(selected, max_files, *range_cols), folder
        )

    is_rejected = F.col("reason").isNotNull()
    valid_uploads = metadata.filter(~is_rejected)
    candidates = valid_uploads.withColumn("is_new", F.lit(True)).unionByName(
        find_matching_stored_rows(stored_metadata, valid_uploads, REPORT_KEY),
        allowMissingColumns=True,
    )
    latest = keep_first(
        candidates, REPORT_KEY, [F.desc("uploaded_at"), F.desc("upload_id")]
    )
    upserts = load_content(
        latest.filter("is_new"), validated.filter(~is_rejected), metrics["uploads"]
    )
    upserts = upserts.withColumns(partition_cols)
    rejects = load_content(
        metadata.filter(is_rejected), validated.filter(is_rejected), metrics["rejects"]
    )
    num_upserted, _, _ = run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(REPORTS, REPORTS.own_columns(upserts)),
        lambda: transaction.append(UPLOAD_LOG, UPLOAD_LOG.own_columns(valid_uploads)),
        lambda: transaction.append(UPLOAD_REJECTS, UPLOAD_REJECTS.own_columns(rejects)),
    )
    return num_upserted


def ingest_uploads(
    store: Database, uploads: DataFrame, folder: str | None = None
) -> int:
    """Ingest uploads and return the number of reports inserted or updated.

    The latest upload per key is kept regardless of arrival order. Other keys are unchanged, and
    invalid uploads are quarantined. Ingestion is idempotent.
    """
    with store.transaction() as transaction:
        return merge_uploads(transaction, uploads, folder)


def describe_reports(store: Database) -> DataFrame:
    """Return each stored report's key, ``path``, ``upload_id``, ``size_bytes`` and ``sha256``."""
    return store.read(REPORTS).select(
        *REPORT_KEY,
        naming.path().alias("path"),
        "upload_id",
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def fetch_quarter(store: Database, year: str, quarter: str) -> DataFrame:
    """Return ``customer``, ``file_name`` and ``content`` for a quarter, using partition pruning."""
    partition_df = store.snapshot().read(
        REPORTS, **naming.partition(F.lit(year), F.lit(quarter))
    )
    reports = partition_df.filter(
        (F.col("report_year") == year) & (F.col("report_quarter") == quarter)
    )
    return reports.select("customer", naming.file_name().alias("file_name"), "content")


def export_folder_tree(store: Database, folder: str) -> int:
    """Export each stored report to its path under ``folder`` and return the file count.

    Reports with invalid file names are skipped and recorded in the ``unexported_reports`` table.
    """
    export_cols = {"path": naming.path(), "reason": naming.file_name_rejection_reason()}
    reports = store.read(REPORTS).withColumns(export_cols)
    with store.transaction() as transaction:
        skipped = schema.UNEXPORTED_REPORTS.own_columns(
            reports.filter("reason IS NOT NULL")
        )
        if num_skipped := transaction.replace(schema.UNEXPORTED_REPORTS, skipped):
            log.warning(
                "%d reports cannot be files; see %s",
                num_skipped,
                schema.UNEXPORTED_REPORTS.name,
            )
    filesystem.make_folder(store.spark, f"{folder}/{schema.REPORT_ROOT}")
    return write_binary_files(reports.filter("reason IS NULL"), folder)


def describe_folder_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return each exported file's ``path``, path-derived key, ``size_bytes`` and ``sha256``."""
    report_root = f"{folder}/{schema.REPORT_ROOT}"
    paths = list_files(spark, report_root).select("path")
    year, quarter, customer = (F.get(F.split("path", "/"), depth) for depth in range(3))
    return with_content(
        repartition_for_file_reads(paths, paths.count(), "path"), report_root
    ).select(
        F.concat_ws("/", F.lit(schema.REPORT_ROOT), "path").alias("path"),
        *(
            column.alias(name)
            for name, column in zip(REPORT_KEY, (customer, year, quarter))
        ),
        F.length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )

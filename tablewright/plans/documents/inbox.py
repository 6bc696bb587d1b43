"""Reconcile a flat directory of reports with the store, using only file names and content.

File names are first joined to the digests of the stored reports. Each file is then read once, by
the task that compares it, and only new or changed content is passed on. No content is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.operators.constraints import first_failure
from tablewright.operators.sieve import build_bitmap_predicate
from tablewright.plans.documents import naming
from tablewright.plans.documents.jobs import repartition_for_file_reads
from tablewright.plans.documents.schema import (
    INBOX_REJECTS,
    REPORT_KEY,
    REPORTS,
    STORE_TABLES,
    UPLOAD_LOG,
)
from tablewright.session import run_concurrently
from tablewright.sources.binary_files import with_content
from tablewright.sources.database import Database, Snapshot
from tablewright.sources.listing import list_files
from tablewright.sources.scratch import materialize

BAD_NAME = "bad_name"


def _diff_inbox(snapshot: Snapshot, inbox_dir: str) -> DataFrame:
    """Return each file with its ``action`` and digest, plus ``content`` if not already stored."""
    files = list_files(snapshot.spark, inbox_dir, at_any_depth=False).filter(
        "size_bytes IS NOT NULL"
    )
    file_keys = files.select("path", *naming.parse_report_key(F.col("path")))
    candidates = snapshot.read(REPORTS).filter(
        build_bitmap_predicate(file_keys, F.struct(*REPORT_KEY))
    )
    stored_digests = candidates.select(
        *REPORT_KEY, F.sha2("content", 256).alias("stored_sha256")
    )
    rejected_digests = snapshot.read(INBOX_REJECTS).selectExpr(
        "file_name AS path", "sha256 AS refused_sha256"
    )
    joined = file_keys.join(stored_digests, list(REPORT_KEY), "left").join(
        rejected_digests, "path", "left"
    )

    repartitioned = repartition_for_file_reads(
        materialize(joined), files.count(), *REPORT_KEY[1:], "path"
    )
    loaded_files = with_content(repartitioned, inbox_dir).withColumns(
        {
            "sha256": F.sha2("content", 256),
            "size_bytes": F.length("content").cast("long"),
        }
    )
    digest = F.col("sha256")
    stored_digest = F.col("stored_sha256")
    action = first_failure(
        {
            BAD_NAME: ~naming.has_valid_key(),
            "added": stored_digest.isNull(),
            "unchanged": stored_digest == digest,
        }
    ).otherwise("replaced")
    is_new = ~F.coalesce(stored_digest, "refused_sha256").eqNullSafe(digest)
    classified = loaded_files.withColumns(
        {"action": action, "content": F.when(is_new, F.col("content"))}
    )
    return classified.withColumnRenamed("path", "file_name")


def reconcile_inbox(
    spark: SparkSession,
    inbox_dir: str,
    store_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert a directory's new or changed ``<customer>.<year>.<quarter>.pdf`` files into the store.

    Returns each ``file_name`` with its ``action`` ('added', 'replaced', 'unchanged' or 'bad_name')
    and the key, size and digest of the currently stored report. Files with an invalid name are
    quarantined. Upserted reports use ``run_time`` (default: now) as their upload time.

    The inbox and all other reports are left unchanged. Changes are committed in one transaction,
    and reruns are idempotent.
    """
    with Database(spark, store_dir).transaction() as transaction:
        transaction.create(*STORE_TABLES, INBOX_REJECTS)
        inbox_diff = _diff_inbox(transaction, inbox_dir).withColumn(
            "uploaded_at", utc_time(run_time)
        )
        inbox_diff = materialize(inbox_diff)
        has_bad_name = F.col("action") == BAD_NAME
        changed_files = inbox_diff.filter("content IS NOT NULL")
        uploads = changed_files.filter(~has_bad_name).withColumns(
            naming.partition(F.col("report_year"), F.col("report_quarter"))
            | {"upload_id": F.xxhash64("file_name", "sha256", "uploaded_at")}
        )
        rejects = changed_files.filter(has_bad_name).withColumnRenamed(
            "action", "reason"
        )
        run_concurrently(
            spark,
            lambda: transaction.upsert(REPORTS, REPORTS.own_columns(uploads)),
            lambda: transaction.append(UPLOAD_LOG, UPLOAD_LOG.own_columns(uploads)),
            lambda: transaction.upsert(
                INBOX_REJECTS, INBOX_REJECTS.own_columns(rejects)
            ),
        )
    metadata_columns = (*REPORT_KEY, "size_bytes", "sha256")
    return inbox_diff.select(
        "file_name",
        "action",
        *(F.when(~has_bad_name, F.col(name)).alias(name) for name in metadata_columns),
    )

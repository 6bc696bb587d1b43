"""Streaming ingestion of uploads into the report store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.documents.jobs import merge_uploads
from tablewright.plans.documents.schema import STORE_TABLES, UPLOAD_SCHEMA
from tablewright.sources.database import Database, Transaction
from tablewright.sources.scratch import materialize
from tablewright.streaming import sink


def _merge_upload_batch(transaction: Transaction, uploads: DataFrame) -> None:
    merge_uploads(transaction, materialize(uploads, transaction.spark))


def file_uploads(
    store: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Ingest reports as they are uploaded. A late, older upload never replaces a newer one."""
    uploads = sink.read_folder_stream(store.spark, inbox, UPLOAD_SCHEMA)
    return sink.start(
        uploads, store, "uploads", _merge_upload_batch, STORE_TABLES, every
    )

"""Streaming job that applies and audits course author changes."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.courses import schema
from tablewright.plans.courses.jobs import get_audited_table, merge_changes
from tablewright.sources.database import Database
from tablewright.streaming import sink


def audit_changes(
    database: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Apply and audit changes arriving in ascending ``seq``. Call ``start_auditing`` first."""
    changes = sink.read_folder_stream(database.spark, inbox, schema.CHANGE_SCHEMA)
    log_tables = schema.AUDIT_LOG, schema.FAILED_CHANGES, schema.HANDLED_CHANGES
    tables_to_compact = get_audited_table(database.snapshot()), *log_tables
    return sink.start(
        changes, database, "author_changes", merge_changes, tables_to_compact, every
    )

"""Entry points that backfill each streaming job from the tables in ``data_dir``.

Each entry point publishes the whole source table in several batches, restarts the stream from its
checkpoint for each batch, and returns the table that the stream maintains.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.courses.queries import (
    create_temp_audited_database,
    author_changes,
)
from tablewright.plans.courses.schema import AUDIT_LOG
from tablewright.plans.documents.jobs import describe_reports
from tablewright.plans.documents.queries import report_files
from tablewright.plans.documents.schema import REPORT_KEY, UPLOAD_LOG
from tablewright.plans.incidents.airports import get_airport_keys
from tablewright.plans.incidents.queries import (
    incident_requests,
    create_temp_incident_database,
    strike_records,
)
from tablewright.plans.incidents.schema import AIRPORTS, INCIDENTS
from tablewright.plans.publications.queries import xml_records
from tablewright.plans.publications.schema import AUTHOR_FACTS, JOURNAL_FACTS, ROOT_TAG
from tablewright.sources.csv_files import write_csv
from tablewright.sources.database import Database
from tablewright.sources.file_order import sort_for_write
from tablewright.sources.tables import read_table, repartition_if_needed
from tablewright.sources.xml_files import write_xml
from tablewright.streaming import courses, documents, incidents, invoices, publications
from tablewright.streaming.backfill import backfill


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(F.to_date(timestamp_col))


def audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the author changes as they arrive, and return the audit trail."""
    database = create_temp_audited_database(spark, data_dir)
    job = partial(courses.audit_changes, database)
    backfill(author_changes(spark, data_dir), F.col("seq"), job)
    return database.read(AUDIT_LOG).drop("audit_id")


def add_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into a preloaded database and return the new incidents with airport keys."""
    database = create_temp_incident_database(spark, data_dir)
    job = partial(incidents.add_requested_incidents, database)
    backfill(incident_requests(spark, data_dir), _to_epoch_day("requested_at"), job)
    detail_cols = [
        name for name in INCIDENTS.names if name not in ("rid", "request_seq")
    ]
    return (
        database.read(INCIDENTS)
        .filter("request_seq IS NOT NULL")
        .join(get_airport_keys(database.read(AIRPORTS)), "airport_id")
        .select(
            F.col("request_seq").alias("seq"),
            "rid",
            "airport_key",
            "state_key",
            *detail_cols,
        )
    )


def load_incidents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load strike CSV files as they arrive, and return the monthly incident counts."""
    database = Database.temporary(spark, "incidents")
    records = repartition_if_needed(strike_records(spark, data_dir), "line_no")
    backfill(
        records,
        F.col("line_no"),
        partial(incidents.load_strike_files, database),
        write_csv,
    )
    return database.read(incidents.MONTHLY_COUNTS)


def request_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests per day and outcome as they arrive."""
    database = Database.temporary(spark, "requests")
    job = partial(incidents.count_request_outcomes, database)
    backfill(incident_requests(spark, data_dir), F.col("seq"), job)
    return database.read(incidents.REQUEST_OUTCOMES)


def journal_facts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the journal facts as XML records arrive, and return the fact table."""
    warehouse = Database.temporary(spark, "warehouse")
    job = partial(publications.update_journal_facts, warehouse)
    backfill(xml_records(spark, data_dir), F.col("record_no"), job)
    return warehouse.read(JOURNAL_FACTS)


def store_reports_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reports as they are uploaded, and return each report's metadata and upload count."""
    store = Database.temporary(spark, "reports")
    job = partial(documents.file_uploads, store)
    backfill(report_files(spark, data_dir), F.col("upload_id"), job)
    upload_counts = (
        store.read(UPLOAD_LOG)
        .groupBy(*REPORT_KEY)
        .agg(F.count("*").alias("num_uploads"))
    )
    return describe_reports(store).drop("path").join(upload_counts, list(REPORT_KEY))


def discount_invoices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream line items by ship date, and return the invoice totals and discounted prices."""
    database = Database.temporary(spark, "invoices")
    job = partial(
        invoices.price_invoices, database, part=read_table(spark, data_dir, "part")
    )
    lines = read_table(spark, data_dir, "lineitem")
    lines = lines.select("l_orderkey", "l_partkey", "l_quantity", "l_shipdate")
    backfill(lines, _to_epoch_day("l_shipdate"), job)
    return database.read(invoices.INVOICE_PRICES)

"""Jobs that load and update the incident database. Each job commits atomically."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import ACCENT_INSENSITIVE_COLLATION
from tablewright.operators.mutations import delete_where
from tablewright.operators.ordering import with_ordinal
from tablewright.plans.incidents import airports, reports, schema
from tablewright.plans.incidents.requests import (
    convert_requests_to_incidents,
    validate_requests,
)
from tablewright.plans.incidents.schema import AIRPORTS, INCIDENTS, REQUEST_REJECTS
from tablewright.plans.incidents.strikes import (
    is_military,
    materialize_clean_strikes,
    read_strike_files,
    rejected_strikes,
)
from tablewright.session import run_concurrently
from tablewright.sources.csv_splits import CsvFormat
from tablewright.sources.database import Database, Snapshot, Transaction
from tablewright.sources.ledger import get_unprocessed_rows
from tablewright.sources.scratch import materialize, materialize_with_metrics
from tablewright.sources.tables import literal_table

log = logging.getLogger(__name__)

# Metadata key in ``marks`` for the Spark collation used to compare airports, airlines and request
# codes. If it is unset, values are compared in lower case.
COLLATION = "collation"


def get_collation(snapshot: Snapshot) -> str | None:
    """Return the collation set by the last load or merge, which all later jobs use."""
    return snapshot.marks.get(COLLATION)


def sky_conditions(spark: SparkSession) -> DataFrame:
    """Build the sky conditions lookup table."""
    rows = [
        (condition_id, name, "") for name, condition_id in schema.SKY_CONDITIONS.items()
    ]
    return literal_table(spark, rows, schema.CONDITIONS.columns)


def create_tables(transaction: Transaction) -> None:
    """Create any missing data tables, seeding the conditions lookup table if it is new."""
    if not transaction.exists(schema.CONDITIONS):
        transaction.replace(schema.CONDITIONS, sky_conditions(transaction.spark))
    transaction.create(*schema.DATA_TABLES, schema.HANDLED_REQUESTS)


def append_airports(transaction: Transaction, df: DataFrame, order: str) -> int:
    """Insert the airports in ``df`` that do not exist yet, and return the number inserted."""
    transaction.create(AIRPORTS)
    existing = transaction.read(AIRPORTS)
    max_id = transaction.greatest_key(AIRPORTS)
    new_rows = airports.build_new_airports(
        df, order, existing, max_id, get_collation(transaction)
    )
    return transaction.append(AIRPORTS, new_rows)


def _append_incidents(transaction: Transaction, df: DataFrame) -> int:
    resolved = airports.with_airport_id(
        df, transaction.read(AIRPORTS), get_collation(transaction)
    )
    return transaction.append(INCIDENTS, INCIDENTS.own_columns(resolved))


def append_strikes(
    transaction: Transaction, records: DataFrame, valid: DataFrame
) -> int:
    """Append the ``valid`` rows of ``records`` as incidents, and quarantine the invalid rows.

    Military flights are excluded from the incidents, but their airports are still stored.
    """

    def write_incidents() -> int:
        append_airports(transaction, valid, "line_no")
        return _append_incidents(
            transaction, valid.filter(~is_military(get_collation(transaction)))
        )

    def write_rejects() -> int:
        return transaction.append(
            schema.STRIKE_REJECTS, rejected_strikes(records, valid)
        )

    num_loaded, _ = run_concurrently(transaction.spark, write_incidents, write_rejects)
    return num_loaded


def _reset_tables(transaction: Transaction, collation: str | None = None) -> None:
    transaction.drop(*schema.DATA_TABLES, schema.HANDLED_REQUESTS)
    transaction.marks[COLLATION] = collation
    create_tables(transaction)


def load_strikes(
    database: Database, records: DataFrame, collation: str | None = None
) -> int:
    """Overwrite the data tables with a full load of the export, and return the incident count.

    If ``collation`` is given, this load and later jobs use it to compare names.
    """
    with database.transaction() as transaction:
        _reset_tables(transaction, collation)
        valid = materialize_clean_strikes(records)
        num_loaded = append_strikes(transaction, records, valid)
        transaction.check_keys(AIRPORTS, INCIDENTS)
    return num_loaded


def load_working_copy(
    database: Database, records: DataFrame, purge: bool = True
) -> int:
    """Load the export like ``load_strikes``, but skip the quarantine and key checks.

    Military flights are retained if ``purge`` is false.
    """
    with database.transaction() as transaction:
        _reset_tables(transaction)
        valid = materialize_clean_strikes(records)
        append_airports(transaction, valid, "line_no")
        return _append_incidents(
            transaction, valid.filter(~is_military()) if purge else valid
        )


def purge_military(database: Database) -> int:
    """Delete military flights from the incidents table, and return the number deleted."""
    with database.transaction() as transaction:
        result = delete_where(
            transaction.read(INCIDENTS), is_military(get_collation(transaction))
        )
        num_deleted = result.changes.count()
        if num_deleted:
            transaction.replace(INCIDENTS, result.table)
    log.info("purged %d military flights", num_deleted)
    return num_deleted


def merge_airports(
    database: Database, collation: str | None = ACCENT_INSENSITIVE_COLLATION
) -> DataFrame:
    """Deduplicate airports under ``collation``, and save it for later name comparisons.

    The airport with the lowest id survives with its spelling unchanged, and the incidents of its
    duplicates are reassigned to it. Both tables are updated atomically. Returns the mapping from
    each original ``airport_id`` to its ``survivor``.
    """
    with database.transaction() as transaction:
        existing = transaction.read(AIRPORTS)
        is_merged = F.col("airport_id") != F.col("survivor")
        mapping, metrics = materialize_with_metrics(
            airports.map_airports_to_survivors(existing, collation),
            merged=F.count_if(is_merged),
        )
        if metrics["merged"]:
            duplicates = mapping.filter(is_merged)
            survivors = existing.join(duplicates, "airport_id", "left_anti")
            remapped = transaction.read(INCIDENTS).join(
                duplicates, "airport_id", "left"
            )
            remapped = remapped.withColumn(
                "airport_id", F.coalesce("survivor", "airport_id")
            )
            run_concurrently(
                database.spark,
                lambda: transaction.replace(INCIDENTS, remapped.drop("survivor")),
                lambda: transaction.replace(AIRPORTS, survivors),
            )
        transaction.check_keys(AIRPORTS, INCIDENTS, all_rows=True)
        transaction.marks[COLLATION] = collation
    log.info("merged %d airports into others", metrics["merged"])
    return mapping


def split_requests(database: Database, requests: DataFrame) -> None:
    """Write accepted and rejected requests to separate tables, without adding incidents."""
    validated = materialize(validate_requests(requests))
    accepted = validated.filter("reason IS NULL").drop("reason")
    with database.transaction() as transaction:
        transaction.replace(schema.ACCEPTED_REQUESTS, accepted)
        transaction.replace(REQUEST_REJECTS, validated.filter("reason IS NOT NULL"))


def append_requests(transaction: Transaction, requests: DataFrame) -> int:
    """Process the requests not yet added or rejected, and return the number of incidents added."""
    max_rid = transaction.greatest_key(INCIDENTS)
    collation = get_collation(transaction)
    unprocessed = get_unprocessed_rows(transaction, schema.HANDLED_REQUESTS, requests)
    validated = materialize(
        validate_requests(unprocessed, collation), transaction.spark
    )
    incidents = convert_requests_to_incidents(
        validated.filter("reason IS NULL"), collation
    )
    numbered, *_ = run_concurrently(
        transaction.spark,
        lambda: with_ordinal(incidents, "request_seq", "rid", max_rid),
        lambda: append_airports(transaction, incidents, "request_seq"),
        lambda: transaction.append(
            REQUEST_REJECTS, validated.filter("reason IS NOT NULL")
        ),
        lambda: schema.HANDLED_REQUESTS.record(transaction, validated),
    )
    return _append_incidents(transaction, numbered)


def add_requested_incidents(database: Database, requests: DataFrame) -> int:
    """Insert valid requests as incidents with the next sequential ids, and return the count.

    Unknown airports are created and invalid requests are quarantined. Requests are deduplicated by
    ``seq``, so retries are idempotent. The tables must have been loaded or created.
    """
    with database.transaction() as transaction:
        return append_requests(transaction, requests)


def write_reports(database: Database) -> None:
    """Rebuild the four report tables from the stored incidents."""
    with database.transaction() as transaction:
        incidents = transaction.read(INCIDENTS)
        top_airlines = reports.get_top_airlines(
            incidents, collation=get_collation(transaction)
        )
        run_concurrently(
            database.spark,
            lambda: transaction.replace(schema.TOP_AIRLINES, top_airlines),
            lambda: transaction.replace(
                schema.BUSY_PHASES, reports.busy_phases(incidents)
            ),
            lambda: transaction.replace(
                schema.PEAK_MONTH, reports.peak_month(incidents)
            ),
            lambda: transaction.replace(
                schema.YEARLY_COUNTS, reports.yearly_counts(incidents)
            ),
        )


def run_incident_database(
    spark: SparkSession,
    strike_files: str,
    requests: str | None,
    output: str,
    numbered: bool = False,
    collation: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load the CSV export, write the reports, then apply the requests from Parquet, if given.

    The load recreates the tables, so rerunning after a failure at any point gives the same result.
    Returns the row count of each table.
    """
    database = Database(spark, output)
    records = read_strike_files(spark, strike_files, numbered, csv_format=csv_format)
    load_strikes(database, records, collation)
    write_reports(database)
    if requests:
        add_requested_incidents(database, spark.read.parquet(requests))
    return database.row_counts(*schema.DATA_TABLES, *schema.REPORT_TABLES)

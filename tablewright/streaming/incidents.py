"""Streaming jobs that write to the incident database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.numbers import parse_integer
from tablewright.operators.joins import anti_join, find_matching_stored_rows, union_all
from tablewright.plans.incidents import jobs, reports, schema
from tablewright.plans.incidents.requests import rejection_reason
from tablewright.plans.incidents.schema import INCIDENTS
from tablewright.plans.incidents.strikes import (
    clean_strikes,
    is_military,
    read_strike_files,
)
from tablewright.session import run_concurrently
from tablewright.sources.csv_splits import CsvFormat
from tablewright.sources.database import Database, Table, Transaction
from tablewright.sources.ledger import Ledger, get_existing_rows, get_unprocessed_rows
from tablewright.sources.scratch import materialize
from tablewright.streaming import sink

# IDs of military flights. These are not stored as incidents, but their IDs cannot be reused.
PURGED_IDS = Table("purged_ids", "rid bigint not null", key=("rid",))
MONTHLY_COUNTS = Table(
    "monthly_counts",
    "year bigint, month bigint, flight_phase string, num_incidents bigint",
    key=("year", "month", "flight_phase"),
)
COUNTED_REQUESTS = Ledger.of("counted_requests", "seq")
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    "request_day date, outcome string, num_requests bigint",
    key=("request_day", "outcome"),
)

# Key in ``transaction.marks`` for the last line number assigned to a row of an unnumbered file.
LAST_LINE_NO = "last_line_no"


def _continue_line_numbers(transaction: Transaction, records: DataFrame) -> DataFrame:
    """Offset 1-based line numbers so that they continue from all previously loaded files."""
    max_rejected_line_no = transaction.greatest_key(schema.STRIKE_REJECTS)
    offset = max(transaction.marks.get(LAST_LINE_NO, 0), max_rejected_line_no)
    transaction.marks[LAST_LINE_NO] = offset + records.count()
    return records.withColumn("line_no", F.col("line_no") + offset)


def _load_batch(
    numbered: bool, csv_format: CsvFormat, transaction: Transaction, files: list[str]
) -> None:
    jobs.create_tables(transaction)
    transaction.create(PURGED_IDS)
    records = read_strike_files(
        transaction.spark, files, numbered, csv_format=csv_format
    )
    if not numbered:
        records = _continue_line_numbers(transaction, records)
    ids = records.select(parse_integer(F.col("rid")).alias("rid"))
    id_tables = [INCIDENTS, PURGED_IDS]
    existing_ids = union_all(
        [
            get_existing_rows(transaction, table, ids).select("rid")
            for table in id_tables
        ]
    )
    is_purged = is_military(jobs.get_collation(transaction))
    cleaned = clean_strikes(records).drop(*schema.OTHER_COLUMNS)
    new_strikes = materialize(anti_join(cleaned, existing_ids, ["rid"]))

    if transaction.exists(MONTHLY_COUNTS):
        existing_counts = transaction.read(MONTHLY_COUNTS)
    else:
        existing_counts = reports.count_by_month_and_phase(transaction.read(INCIDENTS))
    updated_counts = (
        existing_counts.unionByName(
            reports.count_by_month_and_phase(new_strikes.filter(~is_purged))
        )
        .groupBy(*MONTHLY_COUNTS.key)
        .agg(F.sum("num_incidents").alias("num_incidents"))
    )
    run_concurrently(
        transaction.spark,
        lambda: jobs.append_strikes(transaction, records, new_strikes),
        lambda: transaction.append(
            PURGED_IDS, new_strikes.filter(is_purged).select("rid")
        ),
        lambda: transaction.replace(MONTHLY_COUNTS, updated_counts),
    )


def load_strike_files(
    database: Database,
    inbox: str,
    every: str | None = None,
    numbered: bool = True,
    csv_format: CsvFormat = CsvFormat(),
) -> StreamingQuery:
    """Load CSV files of any size as they arrive and incrementally update the monthly counts.

    A row whose ID appeared in an earlier file is rejected, just like a duplicate within one file.
    If ``numbered`` is false, rows are ordered by batch, then by file name and position.
    """
    load_batch = partial(_load_batch, numbered, csv_format)
    tables_to_compact = schema.AIRPORTS, INCIDENTS, schema.STRIKE_REJECTS, PURGED_IDS
    return sink.start_file_path_stream(
        inbox, database, "strike_files", load_batch, tables_to_compact, every
    )


def add_requested_incidents(
    database: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Insert exactly one incident per valid request, even if the request is late or duplicated."""
    requests = sink.read_folder_stream(database.spark, inbox, schema.REQUEST_SCHEMA)
    tables_to_compact = (
        schema.AIRPORTS,
        INCIDENTS,
        schema.REQUEST_REJECTS,
        schema.HANDLED_REQUESTS,
    )
    return sink.start(
        requests, database, "requests", jobs.append_requests, tables_to_compact, every
    )


def _count_batch(transaction: Transaction, requests: DataFrame) -> None:
    transaction.create(COUNTED_REQUESTS, REQUEST_OUTCOMES)
    outcomes = requests.select(
        "seq",
        F.to_date("requested_at").alias("request_day"),
        F.coalesce(rejection_reason(), F.lit("Accepted")).alias("outcome"),
    )
    outcomes = materialize(outcomes.distinct(), transaction.spark)
    new_outcomes = materialize(
        get_unprocessed_rows(transaction, COUNTED_REQUESTS, outcomes)
    )
    increments = new_outcomes.select(
        *REQUEST_OUTCOMES.key, F.lit(1).alias("num_requests")
    )
    existing_counts = find_matching_stored_rows(
        transaction.read(REQUEST_OUTCOMES), increments, REQUEST_OUTCOMES.key
    )
    grouped_counts = existing_counts.unionByName(increments).groupBy(
        *REQUEST_OUTCOMES.key
    )
    total = F.sum("num_requests").alias("num_requests")
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(REQUEST_OUTCOMES, grouped_counts.agg(total)),
        lambda: COUNTED_REQUESTS.record(transaction, new_outcomes),
    )


def count_request_outcomes(
    database: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update request counts by day and outcome.

    There is no cutoff for late data, so every counted ``seq`` is stored. Each batch is deduplicated
    map-side before the shuffle, so a heavily duplicated request does not cause task skew.
    """
    requests = sink.read_folder_stream(database.spark, inbox, schema.REQUEST_SCHEMA)
    tables_to_compact = COUNTED_REQUESTS, REQUEST_OUTCOMES
    return sink.start(
        requests, database, "request_outcomes", _count_batch, tables_to_compact, every
    )

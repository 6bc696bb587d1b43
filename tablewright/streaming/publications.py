"""Streaming ingestion of XML into the publications database and its warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.joins import anti_join, find_matching_stored_rows
from tablewright.plans.publications import facts, jobs
from tablewright.plans.publications.records import (
    first_records,
    parse_records,
    rejected_records,
)
from tablewright.plans.publications.schema import (
    ARTICLES,
    JOURNAL_FACTS,
    JOURNAL_KEY,
    NORMALIZED_TABLES,
    RECORD_COLUMNS,
    REJECTED_RECORDS,
    TOUCHED_AUTHORS,
    TOUCHED_JOURNALS,
)
from tablewright.plans.publications.warehouse import refresh_warehouse
from tablewright.session import run_concurrently
from tablewright.sources.database import Database, Table, Transaction
from tablewright.sources.ledger import Ledger, get_existing_rows
from tablewright.sources.scratch import materialize
from tablewright.streaming import sink

COUNTED_ARTICLES = Ledger.of("counted_articles", "pmid")
JOURNAL_YEARS = Table(
    "journal_years",
    "issn string, journal_title string, year string, num_articles bigint",
    key=(*JOURNAL_KEY, "year"),
)
TABLES = (COUNTED_ARTICLES, JOURNAL_YEARS, JOURNAL_FACTS, REJECTED_RECORDS)


def _count_batch(transaction: Transaction, records: DataFrame) -> None:
    transaction.create(*TABLES)
    parsed = parse_records(records, with_authors=False)
    parsed = parsed.select("record_no", "reason", "pmid", *JOURNAL_YEARS.key)
    parsed = materialize(parsed, transaction.spark)
    counted_articles = get_existing_rows(transaction, COUNTED_ARTICLES, parsed)
    new_articles = materialize(
        anti_join(first_records(parsed), counted_articles, ["pmid"])
    )

    increments = new_articles.select(*JOURNAL_YEARS.key, F.lit(1).alias("num_articles"))
    existing_counts = find_matching_stored_rows(
        transaction.read(JOURNAL_YEARS), increments, JOURNAL_KEY
    )
    updated_counts = facts.yearly_counts(existing_counts.unionByName(increments))
    run_concurrently(
        transaction.spark,
        lambda: transaction.upsert(JOURNAL_FACTS, facts.journal_facts(updated_counts)),
        lambda: transaction.upsert(
            JOURNAL_YEARS,
            find_matching_stored_rows(updated_counts, increments, JOURNAL_YEARS.key),
        ),
        lambda: COUNTED_ARTICLES.record(transaction, new_articles),
        lambda: transaction.append(
            REJECTED_RECORDS, rejected_records(records, parsed, new_articles)
        ),
    )


def update_journal_facts(
    warehouse: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the journal facts as records arrive in ascending ``record_no``.

    Counts by journal and year are stored alongside the facts, so each batch recomputes only the
    affected journals and never rereads earlier articles.
    """
    records = sink.read_folder_stream(warehouse.spark, inbox, RECORD_COLUMNS)
    return sink.start(records, warehouse, "xml_records", _count_batch, TABLES, every)


def load_publication_files(
    output: Database, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Load incoming plain XML files of any size into the publications database and warehouse.

    ``output`` points to a new directory or to the output of ``run_publication_warehouse``. Records
    are ordered by batch, then by file name and position, and the first one per article is kept.
    The warehouse recomputes only the affected facts and catches up automatically after a restart.
    """
    publications, warehouse = jobs.databases(output.spark, output.root)

    def refresh() -> None:
        if publications.snapshot().exists(ARTICLES):
            refresh_warehouse(publications, warehouse)

    tables_to_compact = (
        *NORMALIZED_TABLES,
        REJECTED_RECORDS,
        TOUCHED_AUTHORS,
        TOUCHED_JOURNALS,
    )
    return sink.start_file_path_stream(
        inbox,
        publications,
        "xml_files",
        jobs.append_files,
        tables_to_compact,
        every,
        refresh,
    )

"""Test stream recovery by interrupting the second micro-batch before or after commit and restarting.

The rows of each input batch are interleaved across several files.
"""

import csv
from datetime import date, timedelta
from functools import partial

import pytest

from tablewright.plans.courses.jobs import start_auditing
from tablewright.plans.courses.schema import CHANGE_SCHEMA
from tablewright.plans.documents.schema import REPORTS, UPLOAD_SCHEMA, UPLOAD_LOG
from tablewright.plans.incidents import schema as incident_schema
from tablewright.plans.incidents import sql as incident_sql
from tablewright.plans.incidents.jobs import create_tables
from tablewright.plans.publications.schema import (
    JOURNAL_FACTS,
    RECORD_COLUMNS,
    REJECTED_RECORDS,
)
from tablewright.sources.csv_files import write_csv
from tablewright.streaming import (
    courses,
    documents,
    incidents,
    invoices,
    publications,
    queries,
    sink,
)
from tests.comparison import assert_matches_sql, assert_rows, recorded_writes
from tests.samples import (
    NOON,
    make_article,
    records,
    request,
    stopped_at_commit,
    strike,
    make_upload,
)
from tests.test_courses import (
    AUTHOR_COLUMNS,
    SEED,
    assert_matches_serial_run,
    random_statements,
)


@pytest.fixture
def run(table, database, tmp_path):
    def run_with_restart(
        job, schema: str, batch1, batch2, published=True, write=sink.write_parquet
    ):
        inbox = str(tmp_path / "inbox")
        sink.publish_to_inbox(table(batch1, schema).repartition(7), inbox, "1", write)
        job(database, inbox).awaitTermination()
        sink.publish_to_inbox(table(batch2, schema).repartition(7), inbox, "2", write)
        with stopped_at_commit(published=published):
            job(database, inbox).awaitTermination()
        job(database, inbox).awaitTermination()

    return run_with_restart


def test_streaming_audit_matches_serial_run(run, database, table):
    start_auditing(database, table(SEED, AUTHOR_COLUMNS))
    statements = random_statements(4)
    run(courses.audit_changes, CHANGE_SCHEMA, statements[:150], statements[150:])
    assert_matches_serial_run(database, statements)


def test_input_batch_is_published_atomically(database, table, tmp_path):
    start_auditing(database, table(SEED, AUTHOR_COLUMNS))
    statements = random_statements(5)
    inbox = str(tmp_path / "inbox")

    def write_while_streaming(df, output_dir: str) -> None:
        for remainder in (1, 0):
            df.filter(f"pmod(seq, 2) = {remainder}").write.mode("append").parquet(
                output_dir
            )
            courses.audit_changes(database, inbox).awaitTermination()

    sink.publish_to_inbox(
        table(statements, CHANGE_SCHEMA), inbox, "1", write_while_streaming
    )
    courses.audit_changes(database, inbox).awaitTermination()
    assert_matches_serial_run(database, statements)
    assert not any("PerTrigger" in option for option in sink.FILE_STREAM_OPTIONS)


def test_duplicate_ids_across_batches_are_rejected_even_if_purged(run, database):
    batch1 = [strike(1), strike(2, airline="Military"), strike(3, sky_conditions="Fog")]
    batch2 = [
        strike(4, rid="1"),
        strike(5, rid="2"),
        strike(6, rid="3"),
        strike(7, flight_date=""),
    ]
    run(
        incidents.load_strike_files,
        incident_schema.EXPORT_SCHEMA,
        batch1,
        batch2,
        write=write_csv,
    )
    expected_counts = [(2005, 3, "takeoff", 2), (None, None, "takeoff", 1)]
    assert_rows(database.read(incidents.MONTHLY_COUNTS), expected_counts)
    assert_rows(
        database.read(incident_schema.INCIDENTS).select("rid"), [(1,), (3,), (7,)]
    )
    rejects_df = database.read(incident_schema.STRIKE_REJECTS).select(
        "line_no", "reason"
    )
    assert_rows(rejects_df, [(3, "bad_sky"), (4, "repeated_rid"), (5, "repeated_rid")])


@pytest.mark.parametrize("published", [False, True])
def test_large_unnumbered_exports_are_split_into_partitions(
    database, tmp_path, settings, published
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    columns = [*incident_schema.LOADED_COLUMNS, "remarks"]
    inbox = tmp_path / "inbox"
    job = partial(incidents.load_strike_files, database, str(inbox), numbered=False)

    def write_batch(batch_name: str, rows: list[dict]) -> None:
        (inbox / batch_name).mkdir(parents=True)
        with open(inbox / batch_name / "export {1}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [columns, *(map(row.get, columns) for row in rows)]
            )

    write_batch(
        "b [first]", [strike(rid, remarks="two\nlines") for rid in range(1, 101)]
    )
    with recorded_writes() as written_dfs:
        job().awaitTermination()
    assert (
        next(df for df in written_dfs if "cells" in df.columns).rdd.getNumPartitions()
        >= 4
    )
    write_batch("a 100%", [strike(101), strike(7, remarks="again\r\nhere")])
    with stopped_at_commit(published=published):
        job().awaitTermination()
    job().awaitTermination()
    assert_rows(database.read(incidents.MONTHLY_COUNTS), [(2005, 3, "takeoff", 101)])
    rejects_df = database.read(incident_schema.STRIKE_REJECTS).select(
        "line_no", "reason", "remarks"
    )
    assert_rows(rejects_df, [(102, "repeated_rid", "again\r\nhere")])


def test_late_and_redelivered_requests_are_inserted_exactly_once(run, database):
    with database.transaction() as transaction:
        create_tables(transaction)
    batch1 = [request(8), request(9, flight_day=0)]
    batch2 = [*batch1, request(2, airport="north field"), request(1, airport="South")]
    run(
        incidents.add_requested_incidents,
        incident_schema.REQUEST_SCHEMA,
        batch1,
        batch2,
        False,
    )
    inserted_df = database.read(incident_schema.INCIDENTS).select(
        "request_seq", "rid", "airport_id"
    )
    assert_rows(inserted_df, [(8, 1, 1), (1, 2, 2), (2, 3, 1)])
    assert_rows(database.read(incident_schema.REQUEST_REJECTS).select("seq"), [(9,)])


def test_streamed_requests_match_batch_job_except_for_id_assignment(spark, small_data):
    inserted_df = queries.add_incidents_stream(spark, small_data)
    expected_sql = f"""(
        SELECT *, lower(airport_name) AS airport_key, lower(state) AS state_key
        FROM ({incident_sql.ADD_INCIDENTS}) JOIN ({incident_sql.UPSERT_AIRPORTS}) USING (airport_id)
    )"""
    details_df = inserted_df.drop("rid", "airport_id")
    assert_matches_sql(
        details_df,
        f"SELECT {', '.join(details_df.columns)} FROM {expected_sql}",
        small_data,
    )
    assert_matches_sql(
        inserted_df.select("rid"), f"SELECT rid FROM {expected_sql}", small_data
    )
    airport_ids_df = inserted_df.select("airport_id").distinct()
    assert_matches_sql(
        airport_ids_df, f"SELECT DISTINCT airport_id FROM {expected_sql}", small_data
    )


@pytest.mark.parametrize("published", [False, True])
def test_outcome_counts_deduplicate_requests_and_include_late_data(
    run, database, published
):
    late_request = request(0, requested_at=NOON - timedelta(days=366, hours=11))
    duplicates = [request(1)] * 5000
    batch1 = [*duplicates, request(2, airline=None)]
    batch2 = [*duplicates, request(3), late_request]
    run(
        incidents.count_request_outcomes,
        incident_schema.REQUEST_SCHEMA,
        batch1,
        batch2,
        published,
    )
    assert_rows(
        database.read(incidents.REQUEST_OUTCOMES),
        [
            (NOON.date(), "Accepted", 2),
            (NOON.date(), "Missing value", 1),
            (date(2023, 3, 1), "Accepted", 1),
        ],
    )


def test_stream_periodically_compacts_appended_data(run, database, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_BETWEEN_COMPACTIONS", 2)
    batch1, batch2 = [request(1)], [request(2)]
    run(
        incidents.count_request_outcomes, incident_schema.REQUEST_SCHEMA, batch1, batch2
    )
    assert len(database.snapshot().folders_in_use()) == 2
    assert_rows(
        database.read(incidents.REQUEST_OUTCOMES), [(NOON.date(), "Accepted", 2)]
    )


def test_journal_facts_count_years_and_articles_across_batches(run, database):
    batch1 = records(make_article(1), make_article(2, journal=None, date=""))
    batch2 = records(
        make_article(1, journal="Beta"),
        make_article(3),
        make_article(4, date="<Year>1</Year>"),
        first=3,
    )
    run(publications.update_journal_facts, RECORD_COLUMNS, batch1, batch2)
    expected_facts = [(None, "Alpha", 3, 2, 1, 0, 0), (None, None, 1, 0, None, 0, 0)]
    assert_rows(database.read(JOURNAL_FACTS), expected_facts)
    assert_rows(
        database.read(REJECTED_RECORDS).drop("record_xml"), [(3, "repeated_pmid")]
    )


def test_late_arriving_upload_does_not_overwrite_newer_report(run, database):
    batch1 = [make_upload(1, 9), make_upload(2, 9, "Zed")]
    batch2 = [make_upload(3, 8), make_upload(4, 10, "Zed")]
    run(documents.file_uploads, UPLOAD_SCHEMA, batch1, batch2 + batch1 + batch2)
    assert_rows(
        database.read(REPORTS).select("customer", "upload_id"),
        [("Acme", 1), ("Zed", 4)],
    )
    assert database.read(UPLOAD_LOG).count() == 4


@pytest.mark.parametrize("published", [False, True])
def test_discount_applies_retroactively_to_earlier_batches(
    run, database, table, published
):
    part_df = table([(1, 10.0)], "p_partkey long, p_retailprice double")
    batch1 = [(1, 1, 3.0), (2, 1, 5.0)]
    batch2 = [(1, 1, 3.0), (3, None, None)]
    run(
        partial(invoices.price_invoices, part=part_df),
        invoices.LINE_COLUMNS,
        batch1,
        batch2,
        published,
    )
    expected_prices = [
        (1, 60.0, 6.0, 54.0),
        (2, 50.0, 5.0, 50.0),
        (3, None, None, None),
    ]
    assert_rows(database.read(invoices.INVOICE_PRICES), expected_prices)

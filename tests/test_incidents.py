from datetime import date

import pytest

from tablewright.plans.incidents import jobs, queries, reports, schema, strikes
from tablewright.plans.incidents.requests import validate_requests
from tablewright.plans.incidents.schema import (
    AIRPORTS,
    EXPORT_SCHEMA,
    INCIDENTS,
    REQUEST_SCHEMA,
)
from tablewright.sources.database import Database
from tests.comparison import assert_rows, snapshot_tables, plan_of, collect_row_counts
from tests.samples import request, stopped_at_commit, strike

# Synthetic export with no line numbers, reordered columns and one extra column.
EXPORT_CSV = """\
aircraft,rid,airport,flight_date,airline,origin,flight_phase,sky_conditions,pilot_warned_flag,\
altitude_ft,cost
Airplane,1,O'DELL,3/5/2005 0:00,ACME,Illinois,Approach,No Cloud,Y,"1,500",0
Airplane,9,BASE,4/1/2006 0:00,Military,Texas,Climb,Overcast,N,0,0
Airplane,3,O'Dell,11/23/2011 0:00,,ILLINOIS,climb,Some Cloud,N,50,0
Glider,4,FIELD,,ACME,Ohio,Descent,Overcast,Y,900,0
Airplane,5,OTHER,1/1/2007 0:00,ACME,Ohio,Climb,Fog,Y,10,0
"""


@pytest.fixture
def export(tmp_path) -> str:
    (tmp_path / "strikes.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "strikes.csv")


@pytest.fixture
def loaded(spark, database, export) -> Database:
    assert jobs.load_strikes(database, strikes.read_strike_files(spark, export)) == 3
    return database


def test_load_recodes_values_and_retains_airports_of_purged_flights(loaded):
    airports = [(1, "O'DELL", "Illinois"), (2, "BASE", "Texas"), (3, "FIELD", "Ohio")]
    assert_rows(loaded.read(AIRPORTS), [(*airport, None) for airport in airports])
    assert_rows(
        loaded.read(INCIDENTS).drop("request_seq"),
        [
            (1, date(2005, 3, 5), 1, "ACME", "Airplane", "landing", "1,500", 1, True),
            (3, date(2011, 11, 23), 1, "", "Airplane", "unknown", "50", 2, False),
            (4, None, 3, "ACME", "Glider", "inflight", "900", 3, True),
        ],
    )
    rejected_df = loaded.read(schema.STRIKE_REJECTS).select(
        "line_no", "sky_conditions", "reason"
    )
    assert_rows(rejected_df, [(5, "Fog", "bad_sky")])
    assert "GreaterThanOrEqual(incident_date" in plan_of(
        reports.yearly_counts(loaded.read(INCIDENTS))
    )


def test_rejected_rows_report_first_validation_failure(table):
    cases = [
        ({"rid": None, "pilot_warned_flag": "y"}, "bad_rid"),
        ({"pilot_warned_flag": None, "sky_conditions": "Fog"}, "bad_flag"),
        ({"sky_conditions": "Overcast ", "airport": "NA"}, "bad_sky"),
        ({"rid": "70", "flight_date": "NA", "airline": "x" * 256}, "missing_value"),
        ({"altitude_ft": "9" * 256, "airline": None}, "too_long"),
        (
            {
                "airline": "😀" * 255,
                "airport": "x" * 300,
                "origin": None,
                "remarks": "NA",
            },
            None,
        ),
        ({"rid": "70", "airline": "MILITARY"}, None),
        ({"rid": " +070"}, "repeated_rid"),
    ]
    records_df = table(
        [strike(i, **fields) for i, (fields, _) in enumerate(cases)], EXPORT_SCHEMA
    )
    rejected_df = strikes.rejected_strikes(
        records_df, strikes.clean_strikes(records_df)
    )
    expected = [(i, reason) for i, (_, reason) in enumerate(cases) if reason]
    assert_rows(rejected_df.select("line_no", "reason"), expected)
    assert_rows(strikes.civil_incidents(records_df).select("line_no"), [(5,)])


def test_rejected_requests_report_first_validation_failure(table):
    cases = [
        ({"flight_year": 1899, "flight_month": 13}, "Invalid flight_year_value value"),
        ({"flight_year": 2025}, "Invalid flight_year_value value"),
        ({"flight_year": None, "flight_month": 0}, "Invalid flight_month_value value"),
        ({"flight_day": 2**40}, "Invalid flight_day_value value"),
        ({"pilot_warned_flag": "Y "}, "Invalid pilot_warned_flag value"),
        ({"sky_conditions": ""}, "Invalid sky_conditions value"),
        ({"flight_month": 2, "flight_day": 29, "airline": None}, "Impossible date"),
        ({"sky_conditions": None, "airline": "x" * 256}, "Missing value"),
        ({"flight_phase": "x" * 256}, "Value too long"),
        (
            {
                "flight_year": 2024,
                "sky_conditions": "OVERCAST",
                "pilot_warned_flag": "n",
            },
            None,
        ),
        (
            {
                "flight_day": None,
                "pilot_warned_flag": None,
                "flight_phase": None,
                "origin": "",
            },
            None,
        ),
    ]
    requests_df = table(
        [request(i, **fields) for i, (fields, _) in enumerate(cases)] * 2,
        REQUEST_SCHEMA,
    )
    validated_df = validate_requests(requests_df).select("seq", "reason")
    assert_rows(validated_df, enumerate(reason for _, reason in cases))


def test_requests_continue_id_sequence_and_retry_is_idempotent(loaded, table):
    rows = [
        request(
            30,
            airport="new",
            airline="MILITARY",
            flight_day=None,
            pilot_warned_flag=None,
        ),
        request(20, airport="New", flight_phase="LANDING ROLL", pilot_warned_flag="y"),
        request(15, airport="Never", flight_month=13),
        request(10, airport="base", origin="TEXAS", flight_phase=None),
    ]
    assert (
        jobs.add_requested_incidents(loaded, table(rows + rows[:1], REQUEST_SCHEMA))
        == 3
    )
    inserted_df = loaded.read(INCIDENTS).filter("request_seq IS NOT NULL")
    assert_rows(
        inserted_df.select(
            "request_seq", "rid", "airport_id", "flight_phase", "warning"
        ),
        [
            (10, 5, 2, "unknown", True),
            (20, 6, 4, "landing", True),
            (30, 7, 4, "takeoff", False),
        ],
    )
    assert_rows(
        loaded.read(AIRPORTS).filter("airport_id > 3"), [(4, "New", "Ohio", None)]
    )
    snapshot = snapshot_tables(loaded, *schema.DATA_TABLES)
    version = loaded.version()
    assert jobs.add_requested_incidents(loaded, table(rows, REQUEST_SCHEMA)) == 0
    assert snapshot_tables(loaded, *schema.DATA_TABLES) == snapshot
    assert loaded.version() == version


def test_purged_request_is_not_reinserted(loaded, table):
    requests_df = table([request(1, airline="Military")], REQUEST_SCHEMA)
    assert jobs.add_requested_incidents(loaded, requests_df) == 1
    assert jobs.purge_military(loaded) == 1
    assert jobs.add_requested_incidents(loaded, requests_df) == 0


def test_purge_deletes_only_military_rows_and_recovers_from_failed_commit(
    database, table
):
    airlines = ["MILITARY", "military", "MILITARY ", "MILITARY CHARTER", ""]
    rows = [strike(i, airline=airline) for i, airline in enumerate(airlines)]
    jobs.load_working_copy(database, table(rows, EXPORT_SCHEMA), purge=False)
    with stopped_at_commit():
        jobs.purge_military(database)
    assert [jobs.purge_military(database), jobs.purge_military(database)] == [2, 0]
    assert_rows(database.read(INCIDENTS).select("airline"), zip(airlines[2:]))


def test_full_job_is_idempotent_after_failed_commit(
    spark, table, database, export, tmp_path
):
    requests_path = str(tmp_path / "requests")
    table([request(1), request(2, flight_day=0)], REQUEST_SCHEMA).write.parquet(
        requests_path
    )
    tables = (*schema.DATA_TABLES, *schema.REPORT_TABLES)
    counts_df = jobs.run_incident_database(spark, export, requests_path, database.root)
    assert_rows(
        counts_df, zip((spec.name for spec in tables), [3, 4, 4, 1, 1, 2, 0, 3, 2])
    )
    snapshot = snapshot_tables(database, *tables)
    with stopped_at_commit(2):
        jobs.run_incident_database(spark, export, requests_path, database.root)
    jobs.run_incident_database(spark, export, requests_path, database.root)
    assert snapshot_tables(database, *tables) == snapshot


def test_preview_returns_ten_distinct_source_rows(spark, small_data):
    preview_df = queries.preview_rows(spark, small_data)
    row_counts = collect_row_counts(preview_df)
    assert len(row_counts) == 10
    assert row_counts <= collect_row_counts(
        queries.strike_records(spark, small_data).select(*preview_df.columns)
    )

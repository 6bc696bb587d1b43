"""Test queries on ties, nulls and empty inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from tablewright.plans.hr.reports import department_salaries
from tablewright.plans.incidents import reports
from tablewright.plans.incidents.schema import EXPORT_SCHEMA
from tablewright.plans.incidents.strikes import civil_incidents
from tablewright.plans.media import catalogue, customers
from tablewright.plans.publications import facts, queries
from tablewright.plans.publications.schema import RECORD_COLUMNS
from tests.comparison import assert_rows
from tests.samples import make_article, records, strike


def assert_query_result(query, input_df, expected, if_empty=()) -> None:
    assert_rows(query(input_df), expected)
    assert_rows(query(input_df.limit(0)), if_empty)


def test_cube_distinguishes_null_year_from_all_years_total(table):
    rows = [
        strike(1),
        strike(2, origin="OHIO", pilot_warned_flag="N"),
        strike(3, flight_date="", sky_conditions="Overcast"),
        strike(4, origin="Utah"),
    ]
    incidents_df = civil_incidents(table(rows, EXPORT_SCHEMA))
    assert reports.build_incident_cube(incidents_df).count() == 36
    assert_query_result(
        lambda df: reports.build_incident_cube(df).filter(
            "rolled_up IN (0, 7, 11, 15)"
        ),
        incidents_df,
        [
            (0, "ohio", 2005, "takeoff", "No Cloud", 2, 1),
            (0, "ohio", None, "takeoff", "Overcast", 1, 1),
            (0, "utah", 2005, "takeoff", "No Cloud", 1, 1),
            (7, "ohio", None, None, None, 3, 2),
            (7, "utah", None, None, None, 1, 1),
            (11, None, 2005, None, None, 3, 2),
            (11, None, None, None, None, 1, 1),
            (15, None, None, None, None, 4, 3),
        ],
    )


def test_duplicate_report_detection_ignores_case_and_commas_but_requires_date(table):
    rows = [
        strike(7),
        strike(3, airport="North Field", altitude_ft="1500"),
        strike(9, airline="acme", flight_phase="Take-off run"),
        strike(4, altitude_ft="1,501"),
        *(strike(line_no, flight_date=None) for line_no in (5, 6)),
    ]
    incidents_df = civil_incidents(table(rows, EXPORT_SCHEMA))
    assert_query_result(reports.second_reports, incidents_df, [(7, 3, 3), (9, 3, 3)])


def test_standard_airline_phase_month_and_year_reports(table):
    rows = [
        ("b", "landing", date(2005, 1, 1)),
        ("B", "landing", date(2011, 12, 31)),
        ("A", "landing", date(2012, 1, 1)),
        ("A", "takeoff", None),
        ("", "takeoff", None),
        ("C", "unknown", date(2004, 6, 30)),
    ]
    incidents_df = table(
        rows, "airline string, flight_phase string, incident_date date"
    )
    top_airlines = [(1, "A", 2), (2, "B", 2), (3, "", 1)]
    assert_query_result(
        lambda df: reports.get_top_airlines(df, k=3), incidents_df, top_airlines
    )
    assert_query_result(reports.busy_phases, incidents_df, [("landing", 3)])
    assert_query_result(reports.peak_month, incidents_df, [(1, 2), (None, 2)])
    assert_query_result(reports.yearly_counts, incidents_df, [(2005, 1), (2011, 1)])


def test_rollup_distinguishes_null_periods_from_totals(table):
    dates = [
        ("2000", "Jan"),
        ("2000", "Jan"),
        ("2000", "Mar"),
        ("2000", "Spr"),
        (None, None),
    ]
    schema = "issn string, journal_title string, year string, month string"
    expected_periods = [
        ("month", "2000", 1, 1, 2),
        ("month", "2000", 1, 3, 1),
        ("month", "2000", None, None, 1),
        ("month", None, None, None, 1),
        ("quarter", "2000", 1, None, 3),
        ("quarter", "2000", None, None, 1),
        ("quarter", None, None, None, 1),
        ("year", "2000", None, None, 4),
        ("year", None, None, None, 1),
        ("journal", None, None, None, 5),
    ]
    assert_query_result(
        facts.journal_periods,
        table([(None, "Alpha", *year_month) for year_month in dates], schema),
        [
            (None, "Alpha", *period, level, count)
            for level, *period, count in expected_periods
        ],
    )


def test_top_authors_per_journal_breaks_ties_by_id(table):
    rows = [(None, "Alpha", author_id) for author_id in (9, 9, 7, 5, 8)] + [
        (None, None, 8)
    ]
    top_authors = [(None, "Alpha", *row) for row in [(1, 9, 2), (2, 5, 1), (3, 7, 1)]]
    assert_query_result(
        facts.top_authors_per_journal,
        table(rows, "issn string, journal_title string, author_id long"),
        [*top_authors, (None, None, 1, 8, 1)],
    )


def test_workers_with_null_salary_are_counted_but_excluded_from_average(table):
    rows = [("HR", 1), ("HR", 2), ("HR", None), ("hr", 0), (None, None)]
    assert_query_result(
        department_salaries,
        table(rows, "department string, salary long"),
        [("HR", 1.5, 3), ("hr", 0.0, 1), (None, None, 1)],
    )


def test_tracks_per_type_includes_unused_types_and_excludes_unknown_types(table):
    media_types_df = table(
        [(1, "Audio"), (2, "Tape")], "media_type_code long, media_type string"
    )
    assert_query_result(
        lambda tracks_df: catalogue.tracks_per_type(media_types_df, tracks_df),
        table([(1,), (1,), (None,), (9,)], "media_type_code long"),
        [("Audio", 2), ("Tape", 0)],
        if_empty=[("Audio", 0), ("Tape", 0)],
    )


def test_buyers_by_state_counts_distinct_buyers_and_omits_states_without_buyers(table):
    customers_df = table(
        [(1, 1), (2, 1), (3, 2), (4, 3), (5, None)], "c_custkey long, c_nationkey long"
    )
    states_df = table(
        [(1, "Utah"), (2, "Iowa"), (3, "Ohio")], "c_nationkey long, state string"
    )
    orders_df = table([(1,), (1,), (2,), (3,), (5,), (None,)], "o_custkey long")
    buyer_counts_df = customers.buyers_by_state(customers_df, orders_df, states_df)
    assert buyer_counts_df.collect() == [("Iowa", 1), ("Utah", 2)]
    assert_rows(
        customers.buyers_by_state(customers_df, orders_df.limit(0), states_df), []
    )


@pytest.fixture
def two_deliveries(table, tmp_path) -> str:
    batch1 = records(
        make_article(1, "A", "O'B", issn="1"),
        make_article(2, "A", "C", journal="Beta", date=""),
    )
    late_articles = make_article(2, "A", "D", issn="1"), make_article(
        3, "D", issn="1", date="<Year>2001</Year>"
    )
    batch2 = records(*late_articles, first=3, received_at=datetime(2024, 11, 1))
    table(batch1 + batch2, RECORD_COLUMNS).write.parquet(
        f"{tmp_path}/article_xml.parquet"
    )
    return str(tmp_path)

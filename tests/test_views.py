"""Test the ad-hoc views on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.entry_points import discover_entry_points
from tests.comparison import assert_rows
from tests.samples import make_article, request, strike

BIRTH_DATE = datetime(2000, 1, 5)


def named(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "workers": named(
        "worker_id first_name last_name salary department birth_date",
        (1, "Al", "Ng", 300_000, "HR", BIRTH_DATE),
        (2, "Bo", None, 300_000, "hr ", BIRTH_DATE),
        (3, "Cy", "Wu", 0, "HR", None),
        (4, "Di", "", None, None, BIRTH_DATE),
    ),
    "worker_titles": named(
        "worker_ref_id worker_title", (1, "Lead"), (1, "Lead"), (None, "Temp")
    ),
    "worker_bonuses": named(
        "worker_ref_id bonus_amount", (1, 2), (1, -9), (4, None), (None, 5)
    ),
    "artists": named("artist_id name", (1, "Duo"), (2, None)),
    "albums": named(
        "album_id title artist_id",
        (1, "A SYMPHONY", 1),
        (2, "Symphony 2", 1),
        (3, None, None),
    ),
    "tracks": named(
        "track_id album_id media_type_code genre_code milliseconds",
        (1, 1, 4, 1, 150_000),
        (2, 1, 9, 2, 4_290_300),
        (3, None, 4, 1, None),
    ),
    "strike_records": [
        strike(10, speed_kt="120", damage="Y"),
        strike(
            20, rid=" 07", origin="OHIO", flight_date="2/30/2005", pilot_warned_flag="N"
        ),
        strike(30, rid="x", airline=None, sky_conditions="Fog", pilot_warned_flag="y"),
        strike(
            40,
            origin="Utah",
            flight_date="1/1/2012",
            flight_phase="Taxi",
            altitude_ft="low",
        ),
        strike(50, aircraft="NA", altitude_ft="5"),
    ],
    "incident_requests": [
        *[request(1, airport="north field")] * 2,
        request(2, flight_month=2, flight_day=30),
        request(3, flight_year=9000),
        request(4, airport="New"),
    ],
    "article_xml": named(
        "record_no record_xml",
        (
            1,
            make_article(
                1,
                "O'Hara/A/A",
                "Ito",
                "Ito",
                date="<Year>1975</Year><Month>Jun</Month>",
            ),
        ),
        (2, make_article(2, title="", date="<MedlineDate>1975 Jun-Jul</MedlineDate>")),
        (
            3,
            make_article(
                "x", "Ito", issn="11", date="<Year>1976</Year><Month>06</Month>"
            ),
        ),
        (4, "<Article"),
    ),
}

EXPECTED_ROWS = {
    "hr.payroll_summary": [(4, 200_000.0, 300_000)],
    "hr.best_paid": [(1, 1, 300_000), (2, 2, 300_000), (3, 3, 0), (4, 4, None)],
    "hr.paid_above_average": [(1, 300_000), (2, 300_000)],
    "hr.salaries_to_query": [(2, "hr ", 300_000), (3, "HR", 0)],
    "hr.incomplete_workers": [(3, 0, "HR", None), (4, None, None, BIRTH_DATE)],
    "hr.worker_names": [(1, "Al Ng"), (2, None), (3, "Cy Wu"), (4, "Di ")],
    "hr.worker_ages": [(1, 25), (2, 25), (3, None), (4, 25)],
    "hr.department_spellings": [("HR", 2), (None, 0)],
    "hr.titles_per_department": [("HR", 2, 1), ("hr ", 1, 0), (None, 1, 0)],
    "hr.bonus_totals": [(1, -7), (4, None), (None, 5)],
    "hr.transferred_bonus_totals": [(1, -7), (4, None), (None, 5)],
    "hr.yearly_pay": [(1, 299_993), (2, 300_000), (3, 0), (4, 0)],
    "hr.typical_bonuses": [(1, -3), (4, None), (None, 5)],
    "hr.salaries_after_raise": [
        (1, "HR", 301_000),
        (2, "hr ", 300_000),
        (3, "HR", 1000),
        (4, None, None),
    ],
    "hr.bonuses_without_clawbacks": [(1, 2), (4, None), (None, 5)],
    "hr.condensed_titles": [(1, "Lead", 2), (None, "Temp", 1)],
    "media.albums_like": [(1, "A SYMPHONY", 1)],
    "media.track_credits": [(1, "A SYMPHONY", "Duo", "Video")],
    "media.artists_with_albums": [(1, "Duo")],
    "media.albums_without_tracks": [(2, "Symphony 2", 1), (3, None, None)],
    "media.albums_per_artist": [(1, "Duo", 2), (2, None, 0)],
    "media.playing_time_by_genre_and_type": [
        (1, 4, 2, 150_000, 150_000.0),
        (2, 9, 1, 4_290_300, 4_290_300.0),
    ],
    "media.track_minutes": [
        (1, Decimal("2.50"), 2),
        (2, Decimal("71.51"), 72),
        (3, None, None),
    ],
    "media.discs_per_album": [(1, 2), (None, None)],
    "media.genre_pairs": [(1, 1, 1), (1, 2, 1), (2, 1, 1), (2, 2, 1)],
    "incidents.renumbered_lines": [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)],
    "incidents.rows_with_integer_id": [(10, 10), (20, 7), (40, 40), (50, 50)],
    "incidents.days_as_written": [("3/5/2005", 3), ("2/30/2005", 1), ("1/1/2012", 1)],
    "incidents.parsed_warnings": [
        (10, True),
        (20, False),
        (30, None),
        (40, True),
        (50, True),
    ],
    "incidents.phase_translations": [("Climb", 4, "takeoff"), ("Taxi", 1, "unknown")],
    "incidents.incidents_in_years": [(10, date(2005, 3, 5))],
    "incidents.incidents_per_month": [
        (2005, 3, "takeoff", 1),
        (None, None, "takeoff", 1),
        (2012, 1, "unknown", 1),
    ],
    "incidents.busy_states": [("ohio", 2)],
    "incidents.highest_strikes": [(10, 1500), (20, 1500), (30, 1500)],
    "incidents.requests_per_reason": [
        (None, 2),
        ("Impossible date", 1),
        ("Invalid flight_year_value value", 1),
    ],
    "incidents.requests_for_past_days": [(1, date(2022, 3, 5)), (4, date(2022, 3, 5))],
    "incidents.airport_of_each_request": [(1, 1), (4, 3)],
    "publications.record_headers": [
        (1, "1", None, "T", "O'Hara"),
        (2, "2", None, "", None),
        (3, "x", "11", "T", "Ito"),
        (4, None, None, None, None),
    ],
    "publications.complete_records": [(1, "T"), (2, ""), (3, "T")],
    "publications.free_text_date_slices": [("1975 Jun-Jul", 1, "1975", "Jun")],
    "publications.month_spellings": [("Jun", 1, 2), ("06", 1, None), (None, 2, None)],
    "publications.journal_of_each_article": [(1, 1), (2, 1)],
    "publications.journal_peak_output": [(None, "Alpha", 2)],
    "publications.credited_names": [(1, "O'Hara", "A", "A"), (1, "Ito", " ", " ")],
    "publications.display_names": [
        ("O'Hara", "A", "A", "O''Hara, A A"),
        ("Ito", " ", " ", "Ito,    "),
    ],
}


@pytest.fixture(scope="module")
def outcomes(spark, small_data, tmp_path_factory):
    """Return a future for each view's comparison, running four at a time to reduce test time."""
    data_dir = tmp_path_factory.mktemp("few-rows")
    views = discover_entry_points()
    for name, rows in TABLES.items():
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")

    def assert_view_rows(name: str) -> None:
        assert_rows(views[name](spark, str(data_dir)), EXPECTED_ROWS[name])

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(assert_view_rows, name) for name in EXPECTED_ROWS}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_view_returns_expected_rows(outcomes, name):
    outcomes[name].result()

import unicodedata

import pytest

from tablewright.cli import main
from tablewright.functions.text import ACCENT_INSENSITIVE_COLLATION
from tablewright.plans.incidents import jobs, schema
from tablewright.plans.incidents.schema import AIRPORTS, INCIDENTS
from tests.comparison import assert_rows, snapshot_tables
from tests.samples import request, stopped_at_commit, strike

DECOMPOSED = unicodedata.normalize("NFD", "São José")
SPELLINGS = [
    "São José",
    "SAO JOSE",
    DECOMPOSED,
    "Sao  Jose",
    "Sao-Jose",
    "Sao Jose ",
    "",
]


@pytest.fixture
def strikes(table):
    airlines = ["Aéro", "AERO", "Zed", "Zed", "aero", "Zed", "Aero"]
    rows = [
        strike(i, airport=name, airline=airlines[i]) for i, name in enumerate(SPELLINGS)
    ]
    return table(
        [*rows, strike(9, airport="", airline="Mílitary")], schema.EXPORT_SCHEMA
    )


def get_request_airport_id(database, table, **overrides) -> int:
    requests = table(
        [request(1, airport="SÂO JOSÈ", **overrides)], schema.REQUEST_SCHEMA
    )
    assert jobs.add_requested_incidents(database, requests) == 1
    return database.read(INCIDENTS).filter("request_seq = 1").first().airport_id


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_collated_database_ignores_accents(
    database, table, strikes, settings, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    assert jobs.load_strikes(database, strikes, ACCENT_INSENSITIVE_COLLATION) == 7
    names = database.read(AIRPORTS).select("airport_id", "airport_name")
    assert_rows(names, enumerate([SPELLINGS[0], *SPELLINGS[3:]], 1))
    jobs.write_reports(database)
    assert_rows(database.read(schema.TOP_AIRLINES), [(1, "AERO", 4), (2, "Zed", 3)])
    assert get_request_airport_id(database, table, sky_conditions="ÖVERCAST") == 1


def test_merge_permanently_remaps_incidents_to_first_spelling(
    database, table, strikes, capsys
):
    assert jobs.load_strikes(database, strikes) == 8
    before = snapshot_tables(database, AIRPORTS, INCIDENTS)
    with stopped_at_commit():
        jobs.merge_airports(database)
    assert_rows(jobs.merge_airports(database, None), [(i, i) for i in range(1, 8)])
    assert snapshot_tables(database, AIRPORTS, INCIDENTS) == before

    accent_sensitive_mapping = jobs.merge_airports(database, "UNICODE_CI")
    assert_rows(accent_sensitive_mapping.filter("airport_id != survivor"), [(3, 1)])
    for _ in range(2):
        main(["merge-airports", database.root])
    assert capsys.readouterr().out == "1 airports merged\n0 airports merged\n"
    assert_rows(
        database.read(AIRPORTS), [row for row in before[0] if row[0] not in (2, 3)]
    )
    remapped = [
        (rid, day, 1 if airport_id in (2, 3) else airport_id, *rest)
        for rid, day, airport_id, *rest in before[1]
    ]
    assert_rows(database.read(INCIDENTS), remapped)
    assert (
        get_request_airport_id(database, table) == 1
        and jobs.purge_military(database) == 1
    )

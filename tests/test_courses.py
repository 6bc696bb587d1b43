import random
import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import IntegrityError
from tablewright.plans.courses import changelog, jobs, schema
from tablewright.plans.courses.schema import (
    AUDIT_LOG,
    AUDITED_AUTHORS,
    CHANGE_SCHEMA,
    FAILED_CHANGES,
)
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, snapshot_tables
from tests.samples import NOON, change, stopped_at_commit

AUTHOR_COLUMNS = "aid long, name string, email string, affiliation string"

# Names and email addresses here and in the statements below are fictional.
SEED = [(1, "Ann", "ann@x.org", "3"), (2, "Bo", "bo@x.org", "1"), (5, "Cy", "cy", "FT")]


def _format_row_image(values):
    affiliation = values and schema.AFFILIATION_NAMES.get(values[2])
    return (
        affiliation
        and f"{{Name:{values[0]} Email:{values[1]} Affiliation:{affiliation}}}"
    )


def simulate_serial_run(statements, initial_authors=SEED, referenced_aids=()):
    """Apply the statements serially and return the final authors, audit log and failures."""
    authors = {aid: tuple(values) for aid, *values in initial_authors}
    last_aid = max(authors)
    audit_log = []
    failures = []
    for seq, _, timestamp, dml_type, aid, *new_values in sorted(
        set(statements), key=lambda row: row[0]
    ):
        if dml_type not in ("INSERT", "UPDATE", "DELETE"):
            failures.append((seq, "bad_type"))
        elif dml_type != "INSERT" and aid not in authors:
            failures.append((seq, "no_match"))
        elif dml_type == "DELETE" and aid in referenced_aids:
            failures.append((seq, "has_modules"))
        elif (
            dml_type == "INSERT"
            and new_values[1] is not None
            and not re.fullmatch(r".+@.+\..+", new_values[1])
        ):
            failures.append((seq, "invalid_email"))
        elif dml_type == "INSERT" and None in new_values:
            failures.append((seq, "missing_value"))
        elif dml_type != "DELETE" and new_values[2] not in (None, "1", "2", "3"):
            failures.append((seq, "unknown_affiliation"))
        else:
            if dml_type == "INSERT":
                aid = last_aid = last_aid + 1
            old_values = authors.pop(aid, None)
            if dml_type != "DELETE":
                authors[aid] = tuple(
                    old_values[i] if value is None else value
                    for i, value in enumerate(new_values)
                )
            audit_log.append(
                (
                    len(audit_log) + 1,
                    seq,
                    aid,
                    timestamp,
                    dml_type,
                    _format_row_image(old_values),
                    _format_row_image(authors.get(aid)),
                )
            )
    return [(aid, *values) for aid, values in authors.items()], audit_log, failures


def random_statements(seed: int) -> list[tuple]:
    """Generate a change log with duplicates, a hot key and author IDs that do not exist yet."""
    rng, statements = random.Random(seed), []
    for seq in range(-5, 900, 3):
        dml_type = rng.choices(["INSERT", "UPDATE", "DELETE", "insert"], [8, 10, 3, 1])[
            0
        ]
        aid = (
            5
            if dml_type == "UPDATE" and rng.random() < 0.4
            else rng.choice([None, *range(40)])
        )
        name = rng.choice([None, "", f"N{seq}", f"N{seq}"])
        email = rng.choice([None, "nope", *[f"e{seq}@x.org"] * 4])
        statements.append(
            change(seq, dml_type, aid, name, email, rng.choice([None, *"1122334"]))
        )
    return statements + rng.sample(statements, 30)


@pytest.fixture
def audited(database, table):
    jobs.start_auditing(database, table(SEED, AUTHOR_COLUMNS))
    return database


def assert_matches_serial_run(database, statements) -> None:
    authors, audit_log, failures = simulate_serial_run(statements)
    assert_rows(database.read(AUDITED_AUTHORS), authors)
    assert_rows(database.read(AUDIT_LOG), audit_log)
    assert_rows(database.read(FAILED_CHANGES).select("seq", "reason"), failures)


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_apply_with_retry_matches_serial_run(audited, table, seed):
    statements = random_statements(seed)
    changes = table(statements, CHANGE_SCHEMA)
    with stopped_at_commit(published=seed == 1):
        jobs.apply_changes(audited, changes.filter("seq < 400"))
    jobs.apply_changes(audited, changes)
    assert jobs.apply_changes(audited, changes) == 0
    assert_matches_serial_run(audited, statements)


def test_history_reconstructs_point_in_time_state(table):
    statements = random_statements(3)
    authors = table(SEED, AUTHOR_COLUMNS)
    validated = changelog.validate_changes(table(statements, CHANGE_SCHEMA))
    replayed = materialize(changelog.replay_changes(validated, authors, 5))
    versions = materialize(
        changelog.build_author_history(changelog.get_applied_changes(replayed), authors)
    )
    for seq in (-99, 100, 400, 700, 999):
        expected, _, _ = simulate_serial_run(
            [row for row in statements if row[0] <= seq]
        )
        assert_rows(
            changelog.get_authors_as_of(versions, seq)[AUDITED_AUTHORS.names], expected
        )


def test_out_of_order_statement_is_quarantined(audited, table):
    jobs.apply_changes(audited, table([change(9, "DELETE", 1)], CHANGE_SCHEMA))
    assert (
        jobs.apply_changes(audited, table([change(4, "DELETE", 2)] * 2, CHANGE_SCHEMA))
        == 0
    )
    assert_rows(
        audited.read(FAILED_CHANGES).select("seq", "reason"), [(4, "out_of_order")]
    )


def test_predicate_and_batch_changes_share_audit_log_without_reusing_ids(
    audited, table
):
    assert jobs.delete_authors(audited, F.nullif("aid", F.lit(2)) != 3, NOON) == 2
    assert (
        jobs.update_authors(
            audited, F.col("name") == "Bo", {"name": F.lit("Bob")}, NOON
        )
        == 1
    )
    inserts = [
        change(1, "INSERT", None, "Di", "di@x.org", "1", batch=7),
        change(2, "INSERT", None, "Ed", "ed@x.org", "2", batch=3),
        change(3, "INSERT", None, "Flo", "flo@x.org", "1", batch=5),
        change(4, "INSERT", None, "Gus", "gusx.org", "1", batch=5),
        change(5, "INSERT", 1, "Hal", "hal@x.org", "3", batch=7),
        change(6, "UPDATE", batch=7),
    ]
    jobs.insert_atomically(audited, table(inserts * 2, CHANGE_SCHEMA))
    assert_rows(
        audited.read(AUDIT_LOG).select(
            "audit_id", "aid", "old_row_data", "new_row_data"
        ),
        [
            (1, 1, "{Name:Ann Email:ann@x.org Affiliation:Contract}", None),
            (2, 5, None, None),
            (
                3,
                2,
                _format_row_image(SEED[1][1:]),
                "{Name:Bob Email:bo@x.org Affiliation:PT}",
            ),
            (4, 6, None, "{Name:Di Email:di@x.org Affiliation:PT}"),
            (5, 7, None, "{Name:Hal Email:hal@x.org Affiliation:Contract}"),
            (6, 8, None, "{Name:Ed Email:ed@x.org Affiliation:FT}"),
        ],
    )
    assert_rows(audited.read(schema.ABORTED_BATCHES), [(5, 4, "invalid_email", 2)])
    before = snapshot_tables(audited, AUDITED_AUTHORS, AUDIT_LOG, FAILED_CHANGES)
    assert_rows(jobs.insert_atomically(audited, table(inserts, CHANGE_SCHEMA)), [])
    assert jobs.apply_changes(audited, table(inserts[:-1], CHANGE_SCHEMA)) == 0
    assert (
        snapshot_tables(audited, AUDITED_AUTHORS, AUDIT_LOG, FAILED_CHANGES) == before
    )


def test_invalid_update_writes_no_audit_entry(audited):
    with pytest.raises(IntegrityError):
        jobs.update_authors(audited, F.lit(True), {"name": F.lit(None)})
    with pytest.raises(IntegrityError, match="foreign key"):
        jobs.update_authors(audited, F.col("aid") == 1, {"affiliation": F.lit("4")})
    with pytest.raises(ValueError):
        jobs.update_authors(audited, F.lit(True), {"aid": F.lit(1)})
    assert_rows(audited.read(AUDITED_AUTHORS), SEED)
    assert_rows(audited.read(AUDIT_LOG), [])


def test_course_database_enforces_key_constraints(database, table):
    invalid_rows = [
        (7, None, "a@x.org", "1"),
        (8, "Al", "a@x.org", "1"),
        (8, "Al", "a@x.org", "1"),
    ]
    assert (
        jobs.build_course_database(database, table(SEED + invalid_rows, AUTHOR_COLUMNS))
        == 2
    )
    assert_rows(
        database.read(schema.AUTHORS),
        [(1, "Ann", "ann@x.org", 3), (2, "Bo", "bo@x.org", 1)],
    )
    assert_rows(
        database.read(schema.AUTHOR_REJECTS).select("aid", "reason"),
        [(5, "unknown_affiliation"), (7, "missing_value"), *[(8, "repeated_key")] * 2],
    )
    modules = table(
        [("M1", "Algebra", "45")], "number string, title string, length_in_min string"
    )
    assert jobs.insert_rows(database, schema.MODULES, modules) == 1
    assert_rows(database.read(schema.MODULES), [("M1", "Algebra", 45, None)])
    author_modules = table([(1, "M1"), (2, "M9")], "aid long, number string")
    with pytest.raises(
        IntegrityError, match="author_module.number missing from modules"
    ):
        jobs.insert_rows(database, schema.AUTHOR_MODULE, author_modules)
    assert (
        jobs.insert_rows(
            database, schema.AUTHOR_MODULE, author_modules.filter("aid = 1")
        )
        == 1
    )


def test_full_refresh_audits_each_change_once(audited, table):
    new_authors = table(
        [SEED[0], (5, "Cy ", "cy", "2"), (9, "Di", "di", "1")], AUTHOR_COLUMNS
    )
    with stopped_at_commit():
        jobs.replace_authors(audited, new_authors, NOON)
    changes = jobs.replace_authors(audited, new_authors, NOON).select(
        "aid", "changed_columns"
    )
    assert_rows(changes, [(2, None), (5, ["name", "affiliation"]), (9, None)])
    assert jobs.replace_authors(audited, new_authors).isEmpty()
    with pytest.raises(IntegrityError, match="repeated keys"):
        jobs.replace_authors(audited, new_authors.union(new_authors))
    assert_rows(
        audited.read(AUDIT_LOG).drop("seq", "dml_timestamp"),
        [
            (1, 2, "DELETE", "{Name:Bo Email:bo@x.org Affiliation:PT}", None),
            (2, 5, "UPDATE", None, "{Name:Cy  Email:cy Affiliation:FT}"),
            (3, 9, "INSERT", None, "{Name:Di Email:di Affiliation:PT}"),
        ],
    )
    assert_rows(audited.read(schema.PREVIOUS_AUTHORS), SEED)
    assert_rows(audited.read(AUDITED_AUTHORS), new_authors.collect())
    assert audited.snapshot().marks[jobs.LAST_AID] == 9

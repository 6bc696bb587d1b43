import random
import re
from collections import defaultdict

import pytest

from tablewright.plans.courses import jobs, queries, schema
from tablewright.sources.database import Database
from tablewright.sources.tables import read_table
from tests.comparison import assert_rows, snapshot_tables
from tests.samples import stopped_at_commit
from tests.test_courses import AUTHOR_COLUMNS, SEED, simulate_serial_run

MODULE_COLUMNS = "batch_id long, number string, title string, length_in_min string"
PAIR_COLUMNS = "batch_id long, aid long, number string"
BATCH_TABLES = (schema.MODULES, schema.AUTHOR_MODULE, schema.BATCH_REJECTS)


def simulate_serial_inserts(module_rows, pair_rows, author_ids):
    """Simulate serial inserts and return the modules, author-module pairs and aborted batch IDs."""
    batches = defaultdict(lambda: ([], []))
    for table_index, rows in enumerate([module_rows, pair_rows]):
        for batch_id, *values in rows:
            batches[batch_id][table_index].append(tuple(values))
    modules, pairs, aborted = {}, set(), []
    for batch_id, (new_modules, new_pairs) in sorted(batches.items()):
        numbers = {number for number, _, _ in new_modules}
        if (
            all(None not in row for row in new_modules + new_pairs)
            and all(
                re.fullmatch(" *[+-]?[0-9]{1,18} *", length)
                for *_, length in new_modules
            )
            and len(numbers - modules.keys()) == len(new_modules)
            and len(set(new_pairs) - pairs) == len(new_pairs)
            and all(
                aid in author_ids and (n in numbers or n in modules)
                for aid, n in new_pairs
            )
        ):
            modules |= {
                n: (n, title, int(length), batch_id) for n, title, length in new_modules
            }
            pairs |= set(new_pairs)
        else:
            aborted.append(batch_id)
    return list(modules.values()), pairs, aborted


@pytest.fixture(scope="module")
def given(spark, small_data):
    """Return the valid sample authors and the results of inserting the sample batches serially."""
    authors = queries.course_authors(spark, small_data).filter(
        "affiliation IN ('1', '2', '3')"
    )
    authors = authors[schema.AUDITED_AUTHORS.names].collect()
    modules = read_table(spark, small_data, "course_modules")
    modules = modules.select("batch_id", "number", "title", "length_in_min").collect()
    pairs = read_table(spark, small_data, "module_authors").select(
        "batch_id", "aid", "number"
    )
    return authors, *simulate_serial_inserts(
        modules, pairs.collect(), {row.aid for row in authors}
    )


def test_incremental_load_of_dependent_batches_with_retry_matches_serial_run(
    database, table
):
    rng, modules, pairs = random.Random(1), [], []
    for batch_id in range(-5, 320):
        numbers = [
            None,
            "",
            "TBD",
            "tbd ",
            *[f"M{batch_id // 3 + offset}" for offset in range(-2, 2)] * 5,
        ]
        for _ in range(rng.randint(0, 2)):
            length = rng.choice([None, "5 min", "9" * 19, *[" +050 ", "0", "-7"] * 9])
            number = rng.choice(numbers)
            title = rng.choice([None, *"T" * 30])
            modules.append((batch_id, number, title, length))
        for _ in range(rng.randint(0, 2)):
            pairs.append(
                (batch_id, rng.choice([None, 5, *[1, 2] * 15]), rng.choice(numbers))
            )
    input_dfs = table(modules, MODULE_COLUMNS), table(pairs, PAIR_COLUMNS)
    jobs.build_course_database(database, table(SEED, AUTHOR_COLUMNS))
    with stopped_at_commit(published=True):
        jobs.insert_module_batches(
            database, *(df.filter("batch_id < 90") for df in input_dfs)
        )
    jobs.insert_module_batches(database, *input_dfs)

    expected_modules, expected_pairs, aborted = simulate_serial_inserts(
        modules, pairs, {1, 2}
    )
    assert len(expected_modules) > 30 and len(expected_pairs) > 20
    assert_rows(database.read(schema.MODULES), expected_modules)
    assert_rows(database.read(schema.AUTHOR_MODULE), expected_pairs)
    assert_rows(database.read(schema.BATCH_REJECTS).select("batch_id"), zip(aborted))
    assert database.read(schema.BATCH_REJECTS).select("reason").distinct().count() == 6
    before = snapshot_tables(database, *BATCH_TABLES)
    assert jobs.insert_module_batches(database, *input_dfs) == 0
    assert snapshot_tables(database, *BATCH_TABLES) == before


def test_sample_modules_are_listed_with_their_authors(spark, small_data, given):
    _, modules, pairs, _ = given
    expected = [
        (number, aid, *details)
        for number, *details in modules
        for aid in [aid for aid, module_number in pairs if module_number == number]
        or [None]
    ]
    assert_rows(queries.insert_modules(spark, small_data), expected)


def test_end_to_end_job_retains_authors_with_modules(
    spark, small_data, given, tmp_path
):
    authors, modules, pairs, aborted = given
    changes = queries.author_changes(spark, small_data)[
        schema.FAILED_CHANGES.names[:-1]
    ].collect()
    final_authors, audit_log, failures = simulate_serial_run(
        changes, authors, {aid for aid, _ in pairs}
    )
    assert any(reason == "has_modules" for _, reason in failures)
    with stopped_at_commit(3):
        jobs.run_course_database(spark, small_data, str(tmp_path))
    counts = dict(jobs.run_course_database(spark, small_data, str(tmp_path)).collect())
    assert counts == {
        "affiliations": 3,
        "authors": len(final_authors),
        "modules": len(modules),
        "author_module": len(pairs),
        "audit_log": len(audit_log),
        "author_rejects": queries.course_authors(spark, small_data).count()
        - len(authors),
        "batch_rejects": len(aborted),
        "change_rejects": len(failures),
    }
    database = Database(spark, str(tmp_path))
    assert_rows(database.read(schema.AUDIT_LOG), audit_log)
    assert_rows(database.read(schema.FAILED_CHANGES).select("seq", "reason"), failures)


def test_key_constraint_violation_aborts_entire_statement(spark, small_data, given):
    authors, _, pairs, _ = given
    referenced_aids = {aid for aid, _ in pairs}
    expected = []
    for aid, name, email, code in authors:
        image_prefix = f"{{Name:{name} Email:{email} Affiliation:"
        expected.append(
            (1, aid, "unknown_affiliation" if code == "3" else None, False, None, None)
        )
        if code == "1":
            expected.append(
                (2, aid, None, True, image_prefix + "PT}", image_prefix + "FT}")
            )
        if code == "3":
            expected.append(
                (
                    3,
                    aid,
                    "has_modules" if aid in referenced_aids else None,
                    False,
                    None,
                    None,
                )
            )
        if code == "3" and aid not in referenced_aids:
            expected.append((4, aid, None, True, image_prefix + "Contract}", None))
    assert {row[0] for row in expected} == {1, 2, 3, 4}
    assert_rows(queries.change_authors_under_keys(spark, small_data), expected)

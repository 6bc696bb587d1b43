from itertools import product
from random import Random

import pytest

from tablewright.operators import conditions
from tablewright.operators.conditions import choose, substitute
from tablewright.plans.courses import chains, jobs, schema
from tests.comparison import assert_rows, recorded_writes
from tests.test_course_modules import (
    MODULE_COLUMNS,
    PAIR_COLUMNS,
    simulate_serial_inserts,
)
from tests.test_courses import AUTHOR_COLUMNS, SEED


@pytest.fixture
def insert(database, table, monkeypatch):
    """Insert batches with a given block size, verify against a serial run, and return the write count."""

    def insert_and_verify(
        numbers_by_batch: dict[int, list], pairs: list[tuple], block_size: int
    ) -> int:
        monkeypatch.setattr(chains, "BLOCK_STAKES", block_size)
        modules = [
            (batch, f"M{number}", "T", "5")
            for batch in numbers_by_batch
            for number in numbers_by_batch[batch]
        ]
        input_dfs = table(modules, MODULE_COLUMNS), table(pairs, PAIR_COLUMNS)
        jobs.build_course_database(database, table(SEED, AUTHOR_COLUMNS))
        with recorded_writes() as written_dfs:
            jobs.insert_module_batches(database, *input_dfs)
        expected_modules, expected_pairs, aborted_batches = simulate_serial_inserts(
            modules, pairs, {1, 2}
        )
        assert expected_modules and aborted_batches
        assert_rows(database.read(schema.MODULES), expected_modules)
        assert_rows(database.read(schema.AUTHOR_MODULE), expected_pairs)
        assert_rows(
            database.read(schema.BATCH_REJECTS).select("batch_id"), zip(aborted_batches)
        )
        assert_rows(
            database.read(schema.STORED_BATCHES),
            zip(numbers_by_batch.keys() - set(aborted_batches)),
        )
        return len(written_dfs)

    return insert_and_verify


def test_conditions_match_truth_tables():
    rng, variables = Random(0), "abcd"
    assignments = [
        dict(zip(variables, values))
        for values in product([False, True], repeat=len(variables))
    ]
    truth_tables = {
        (name, False, True): [assignment[name] for assignment in assignments]
        for name in variables
    }
    truth_tables |= {value: [value] * len(assignments) for value in (False, True)}
    for _ in range(300):
        operands = rng.choices(list(truth_tables), k=3)
        expected = [
            if_true if test else if_false
            for test, if_true, if_false in zip(*map(truth_tables.get, operands))
        ]
        condition = conditions.from_json(
            conditions.as_row("made", choose(*operands))[1]
        )
        assert [
            substitute(condition, assignment) for assignment in assignments
        ] == expected
        truth_tables[condition] = expected
    assert len(set(map(tuple, truth_tables.values()))) == len(truth_tables)


def test_result_is_unknown_only_if_it_depends_on_unbound_variable():
    a_or_b = choose(("a", False, True), True, ("b", False, True))
    assert [substitute(a_or_b, {"a": value}) for value in (True, False)] == [True, None]


def test_ten_thousand_overlapping_batches_take_logarithmically_many_steps(insert):
    numbers_by_batch = {batch: [batch, batch + 1] for batch in range(10_000)}
    pairs = [
        (batch, 1, f"M{number}")
        for batch in numbers_by_batch
        for number in numbers_by_batch[batch]
    ]
    # This yields over 400 blocks, which nine rounds of pointer jumping cover.
    assert insert(numbers_by_batch, pairs, block_size=98) <= 16 + 9


def test_wide_and_interleaved_chains_are_contracted(insert):
    numbers_by_batch = {
        2 * batch: range(batch, batch + 6) for batch in range(-500, 500)
    }
    numbers_by_batch |= {
        2 * batch + 1: [f"x{batch}", f"x{batch + 30}"] for batch in range(-500, 500)
    }
    pairs = [
        (batch, 1, f"M{batch // 2 - 3}")
        for batch in numbers_by_batch
        if batch % 50 == 0
    ]
    assert insert(numbers_by_batch, pairs, block_size=100) <= 16 + 8


def test_random_dependencies_with_hot_key_and_oversized_batches(insert):
    rng, numbers_by_batch, pairs = Random(0), {}, []
    for batch in range(900):
        nearby_numbers = (
            range(batch - 60, batch + 3)
            if batch % 300 == 150
            else range(batch - 4, batch + 3)
        )
        numbers_by_batch[batch] = rng.sample(nearby_numbers, rng.randint(1, 2)) + [
            "TBD"
        ] * (batch % 40 == 7)
        numbers_by_batch[batch] += [
            f"{batch // 2}-{i}" for i in range(200 * (batch in (100, 101, 600)))
        ]
        author_ids = [aid for aid in (1, 2) if rng.random() < 0.3]
        pairs += [(batch, aid, f"M{rng.choice(nearby_numbers)}") for aid in author_ids]
    insert(numbers_by_batch, pairs, block_size=60)


def test_oversized_batch_cannot_reference_module_inserted_by_later_batch(insert):
    numbers_by_batch = {0: ["a"], 1: ["a", "wanted"], 2: range(20), 3: ["wanted"]}
    insert(numbers_by_batch, [(2, 1, "Mwanted")], block_size=10)

from pathlib import Path
from random import Random

import pytest

from tablewright.plans.courses import jobs, schema
from tablewright.sources import database as storage
from tablewright.sources.database import Table
from tablewright.sources.ledger import (
    MAX_WRITE_RANGES,
    Ledger,
    get_existing_rows,
    get_unprocessed_rows,
)
from tablewright.streaming import courses, sink
from tests.comparison import assert_rows, count_files_read
from tests.samples import change
from tests.test_courses import AUTHOR_COLUMNS, SEED

SEEN = Ledger.of("seen", "id")


def record(database, df) -> None:
    with database.transaction() as transaction:
        transaction.create(SEEN)
        SEEN.record(transaction, df)


def test_files_scanned_for_late_duplicate_stay_constant_as_ledger_grows(
    database, table, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    file_counts = []
    for batch in range(8):
        record(
            database,
            table(zip(range(100 * batch, 100 * batch + 90)), "id long").coalesce(1),
        )
        incoming_df = table([(5,), (95,), (10**6,)], "id long")
        new_df = get_unprocessed_rows(
            database.snapshot(), SEEN, incoming_df.filter("id != 95")
        )
        assert_rows(new_df, [(10**6,)])
        file_counts.append(count_files_read(new_df))
    assert file_counts == [1] * 8
    assert_rows(
        get_unprocessed_rows(database.snapshot(), SEEN, incoming_df), [(95,), (10**6,)]
    )
    assert not get_existing_rows(
        database.snapshot(), SEEN, incoming_df.filter("id > 999")
    ).inputFiles()


def test_sparse_and_extreme_keys_are_found_with_bounded_partition_count(
    database, table
):
    rng = Random(0)
    keys = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(600))]
    record(database, table(zip(keys[:400]), "id long").coalesce(1))
    assert len(database.read(SEEN).inputFiles()) <= MAX_WRITE_RANGES
    for _ in range(2):
        new_df = get_unprocessed_rows(
            database.snapshot(), SEEN, table(zip([*keys, None]), "id long")
        )
        assert_rows(new_df, zip([*keys[400:], None]))
        database.compact(SEEN)


def test_stream_does_not_read_audit_log_or_unrelated_batches(database, table, tmp_path):
    jobs.start_auditing(database, table(SEED, AUTHOR_COLUMNS))
    changes = [change(seq, "UPDATE", 1 + seq % 3, f"N{seq}") for seq in range(30)]
    inbox = str(tmp_path / "inbox")
    root = Path(database.root)

    def publish_and_process(batch_name: str, rows) -> None:
        sink.publish_to_inbox(table(rows, schema.CHANGE_SCHEMA), inbox, batch_name)
        courses.audit_changes(database, inbox).awaitTermination()

    publish_and_process("1", changes[:10])
    publish_and_process("2", changes[10:20])
    skipped_dirs = ("audit_log", "change_rejects", "handled_changes/_write=2")
    part_files = [
        path for name in skipped_dirs for path in (root / name).rglob("part*")
    ]
    original_contents = {path: path.read_bytes() for path in part_files}
    for path in original_contents:
        path.write_bytes(b"deliberately corrupted for the test")
    publish_and_process("3", changes[20:] + changes[2:4])
    for path, content in original_contents.items():
        path.write_bytes(content)
    audit_df = database.read(schema.AUDIT_LOG).select("seq")
    assert_rows(
        audit_df.union(database.read(schema.FAILED_CHANGES).select("seq")),
        zip(range(30)),
    )


@pytest.mark.parametrize("partition_by", [(), ("parity",)])
def test_compaction_rewrites_only_recent_folders(
    database, table, monkeypatch, partition_by
):
    monkeypatch.setattr(storage, "SETTLED_ROWS", 9)
    teams = Table(
        "teams", "team long, parity long, name string", ("team",), (), (), partition_by
    )

    def make_teams_df(name: str, *team_ids: int):
        return table(
            [(team_id, team_id % 2, name) for team_id in team_ids], teams.columns
        )

    database.store(teams, make_teams_df("settled", *range(9)))
    (base_folder,) = database.snapshot().folders_in_use()
    for name in ("first", "second"):
        with database.transaction() as transaction:
            transaction.upsert(teams, make_teams_df(name, 1, 2, 20))
            transaction.delete(teams, make_teams_df(name, 2, len(name)))
        rows_before = database.read(teams).collect()
        database.compact(teams)
        assert_rows(database.read(teams), rows_before)
        assert base_folder in database.snapshot().folders_in_use()
        assert len(database.snapshot().folders_in_use()) == 3
    assert sorted(row.team for row in rows_before) == [0, 1, 3, 4, 7, 8, 20]

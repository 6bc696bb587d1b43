import random
from pathlib import Path
from unittest import mock
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tablewright.operators.constraints import IntegrityError
from tablewright.session import run_concurrently
from tablewright.sources import binary_files, csv_files, filesystem, scratch, xml_files
from tablewright.sources.database import COMPACTION_THRESHOLD, Database, Table
from tablewright.sources.listing import list_files
from tests.comparison import assert_rows, find_shuffles
from tests.samples import stopped_at_commit

TEAMS = Table("teams", "team bigint not null, name string", key=("team",))
PEOPLE = Table("people", "id bigint not null, team bigint", ("id",), (("team", TEAMS),))
TEAM_COLUMNS = "team long, name string"


def test_csv_round_trip_preserves_values(spark, table, tmp_path):
    # Synthetic values that exercise CSV quoting, escaping and encoding edge cases.
    rng = random.Random(2)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "﻿",
        "é😀",
        "NA",
        "007",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(400)]
    values += [*tokens, "x" * 100_000, "", None]
    rows = [(i, value, values[-i]) for i, value in enumerate(values)]
    schema = "n bigint, a string, b string"
    csv_files.write_csv(table(rows, schema).repartition(3), str(tmp_path / "csv"))
    result_df = csv_files.read_csv(spark, str(tmp_path / "csv"), schema)
    assert_rows(result_df, [(i, a or None, b or None) for i, a, b in rows])


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_csv_rows_are_numbered_by_file_and_position(spark, tmp_path):
    (tmp_path / "2.csv").write_bytes(b"v\r\nthird\r\nfourth\r\nfifth\r\n")
    (tmp_path / "1.csv").write_text('v\n"fir\nst"\nsecond\n')
    numbered_df = csv_files.read_unnumbered_csv(spark, str(tmp_path), "n")
    assert_rows(
        numbered_df, enumerate(["fir\nst", "second", "third", "fourth", "fifth"], 1)
    )


def test_file_names_are_ordered_by_code_point(spark, tmp_path):
    names = sorted(["a b", "a!b", "a%b", "a+b", "aZb", "a^b", "azb", "a{b"])
    for name in reversed(names):
        (tmp_path / f"{name}.csv").write_text(f"v\n{name}\n")
    numbered_df = csv_files.read_unnumbered_csv(spark, str(tmp_path), "n", header=["v"])
    assert_rows(numbered_df, enumerate(names, 1))


def test_numbered_xml_preserves_all_records_across_splits(
    spark, table, tmp_path, settings
):
    # Synthetic records, deliberately malformed.
    records = [
        "<A>é\r\n</A>\n",
        "<A><B",
        "",
        "a & b ?>",
        "<A/><A/>",
        "</Root>",
        "<!-- open",
    ] * 30
    rows = list(enumerate(records, -3))
    output_dir = str(tmp_path / "xml")
    xml_files.write_numbered_xml(
        table(rows, "record_no long, record_xml string"), output_dir, "Root"
    )
    settings({"spark.sql.files.maxPartitionBytes": "199"})
    assert_rows(xml_files.read_numbered_xml(spark, output_dir), rows)


def test_numbered_xml_files_are_well_formed_documents(table, tmp_path):
    records_df = table(
        [(1, "<A/>"), (2, "<A/>"), (3, "<A/>")], "record_no long, record_xml string"
    )
    xml_files.write_numbered_xml(records_df, str(tmp_path / "xml"), "Root")
    assert (
        sum(
            len(ElementTree.parse(path).getroot())
            for path in tmp_path.glob("xml/part-*")
        )
        == 3
    )


def test_plain_xml_is_split_and_numbered_in_document_order(spark, tmp_path, settings):
    records = [f'<Item n="{i}">\n<ItemName>é{i}</ItemName></Item>' for i in range(60)]
    # Simulate a truncated record.
    records[20] = "<Item><ItemName>cut sh"
    (tmp_path / "b.xml").write_text(f"<Items>{''.join(records[50:])}</Items>")
    (tmp_path / "a.xml").write_text(
        f'<?xml version="1.0"?>\n<Items>{"".join(records[:50])}</Items>\n'
    )
    settings({"spark.sql.files.maxPartitionBytes": "199"})
    result_df = xml_files.read_xml(spark, str(tmp_path), "Item", after=100)
    assert_rows(result_df.drop("received_at"), enumerate(records, 101))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        xml_files.read_numbered_xml(spark, str(tmp_path)).collect()


def test_binary_file_round_trip_preserves_content(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(binary_files, "BYTES_PER_BATCH", 2)
    output_dir = str(tmp_path / "100% files")
    rows = [
        ("a/x.bin", bytes(range(256))),
        ("y.gz", b"\n"),
        ("_a/.b/é: %41", b"1"),
        ("empty", b""),
    ]
    assert (
        binary_files.write_binary_files(
            table(rows, "path string, content binary"), output_dir
        )
        == 4
    )
    files_df = list_files(spark, output_dir).drop("modified_at").coalesce(1)
    result_df = binary_files.with_content(files_df, output_dir)
    assert_rows(result_df, [(path, len(content), content) for path, content in rows])


def test_binary_file_writer_rejects_path_traversal(table, tmp_path):
    files_df = table([("../x", b"")], "path string, content binary")
    with pytest.raises(Exception, match="leads out"):
        binary_files.write_binary_files(files_df, str(tmp_path / "inner"))


def test_materialize_writes_to_shared_scratch_directory(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = scratch.shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def test_short_lived_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived(spark):
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(outer_df))
        assert scoped_df.count() == 3
    assert not any(filesystem.exists(spark, path) for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_create_skips_existing_table_and_drop_ignores_missing_table(database, table):
    database.store(TEAMS, table([(1, "a")], TEAM_COLUMNS))
    with database.transaction() as transaction:
        transaction.drop(PEOPLE)
        transaction.create(TEAMS, PEOPLE)
    assert_rows(database.row_counts(TEAMS, PEOPLE), [("teams", 1), ("people", 0)])
    assert database.read(PEOPLE).dtypes == [("id", "bigint"), ("team", "bigint")]
    with database.transaction() as transaction:
        transaction.drop(TEAMS)
    with pytest.raises(LookupError):
        database.read(TEAMS)


def test_interrupted_transaction_leaves_tables_unchanged(spark, database, table):
    database.store(TEAMS, table([(1, "old")], TEAM_COLUMNS))
    with stopped_at_commit(), database.transaction() as transaction:
        transaction.replace(
            TEAMS, transaction.read(TEAMS).withColumn("name", F.lit("new"))
        )
        transaction.replace(PEOPLE, table([(1,)], "id long"))
    reopened_db = Database(spark, database.root)
    assert_rows(reopened_db.read(TEAMS), [(1, "old")])
    assert not reopened_db.snapshot().exists(PEOPLE)


def test_concurrent_write_causes_commit_conflict(spark, database, table):
    with pytest.raises(FileExistsError), database.transaction() as stale_transaction:
        stale_transaction.create(PEOPLE)
        Database(spark, database.root).store(TEAMS, table([(1, "fast")], TEAM_COLUMNS))
    assert_rows(database.read(TEAMS), [(1, "fast")])


def test_upserts_and_deletes_apply_in_order(database, table):
    with database.transaction() as transaction:
        transaction.replace(TEAMS, table([(1, "a"), (2, "b"), (3, "c")], TEAM_COLUMNS))
        transaction.upsert(TEAMS, table([(2, "B"), (9, "I")], TEAM_COLUMNS))
        transaction.delete(TEAMS, table([(3,), (9,), (7,)], "team long"))
        transaction.append(TEAMS, table([(3, "again")], TEAM_COLUMNS))
    assert_rows(database.read(TEAMS), [(1, "a"), (2, "B"), (3, "again")])
    assert database.snapshot().greatest_key(TEAMS) == 9


def test_repeated_upserts_trigger_compaction(spark, database, table):
    database.store(TEAMS, table([(1, "kept"), (2, "first")], TEAM_COLUMNS))
    for i in range(COMPACTION_THRESHOLD):
        with database.transaction() as transaction:
            transaction.upsert(TEAMS, table([(2, str(i))], TEAM_COLUMNS))
    reopened_db = Database(spark, database.root)
    assert_rows(reopened_db.read(TEAMS), [(1, "kept"), (2, str(i))])
    (data_dir,) = reopened_db.snapshot().folders_in_use()
    assert Path(data_dir).is_dir()


@pytest.mark.parametrize(
    "rows, message",
    [
        ([(None, 1)], "1 rows of people lack one of id"),
        ([(1, 1), (1, None)], "1 repeated keys in people"),
        ([(1, 5)], "1 values of people.team missing from teams"),
    ],
)
def test_constraint_violations_abort_transaction(database, table, rows, message):
    database.store(TEAMS, table([(1, "a")], TEAM_COLUMNS))
    with (
        pytest.raises(IntegrityError, match=message),
        database.transaction() as transaction,
    ):
        transaction.replace(PEOPLE, table(rows, "id long, team long"))
        transaction.check_keys(PEOPLE)
    assert not database.snapshot().exists(PEOPLE)


def test_appended_keys_are_validated_against_existing_keys(database, table):
    database.store(TEAMS, table([(1, "a"), (2, "b")], TEAM_COLUMNS))
    with (
        pytest.raises(IntegrityError, match="1 repeated"),
        database.transaction() as transaction,
    ):
        transaction.append(TEAMS, table([], TEAM_COLUMNS))
        transaction.check_keys(TEAMS)
        transaction.append(TEAMS, table([(2, "again"), (3, "c")], TEAM_COLUMNS))
        transaction.check_keys(TEAMS)


def test_large_append_validation_shuffles_keys_once(database, table, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df_cls = type(
        database.store(TEAMS, table([(1, "a"), (1, "old"), (2, "b")], TEAM_COLUMNS))
    )
    database.store(PEOPLE, table([(1, 8)], "id long, team long"))
    with database.transaction() as transaction:
        transaction.append(
            TEAMS, table([(2, "c"), (3, "d"), (3, "e"), (4, "f")], TEAM_COLUMNS)
        )
        transaction.append(PEOPLE, table([(2, 4), (3, 9)], "id long, team long"))
        with pytest.raises(
            IntegrityError, match="^1 values of people.team missing from teams$"
        ):
            transaction.check_keys(PEOPLE)
        with (
            mock.patch.object(
                df_cls, "collect", autospec=True, side_effect=df_cls.collect
            ) as spy,
            pytest.raises(IntegrityError, match="^2 repeated keys in teams$"),
        ):
            transaction.check_keys(TEAMS)
    assert len(find_shuffles("team", spy.call_args.args)) == 1


def test_compaction_preserves_rows(database, table):
    with database.transaction() as transaction:
        transaction.replace(TEAMS, table([(1, "a")], TEAM_COLUMNS))
        transaction.append(TEAMS, table([(2, "b")], TEAM_COLUMNS))
    database.compact(TEAMS)
    assert_rows(database.read(TEAMS), [(1, "a"), (2, "b")])
    assert len(database.snapshot().folders_in_use()) == 1


def test_tables_can_be_queried_in_sql(spark, database, table):
    database.store(TEAMS, table([(1, "a")], TEAM_COLUMNS))
    database.create_views(TEAMS)
    assert_rows(spark.sql("SELECT name FROM teams"), [("a",)])

"""Test that exports and loads either avoid shuffling wide rows or compress them first."""

import pytest

from tablewright.operators.ranking import keep_first
from tablewright.operators.sieve import keep_first_in_place
from tablewright.plans.incidents.jobs import load_strikes
from tablewright.plans.incidents.schema import EXPORT_SCHEMA
from tablewright.sources.file_order import sort_for_write
from tablewright.sources.scratch import materialize
from tests.comparison import assert_rows, recorded_writes, find_shuffles
from tests.samples import strike


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def test_sort_for_write_orders_rows_and_compresses_shuffle_data(spark):
    sort_key = "nullif(id * 7919 % 20000, 0)"
    df = spark.range(20_000).selectExpr(
        f"{sort_key} AS place", f"'row é ' || {sort_key} AS text"
    )
    sorted_df = sort_for_write(df, "place")
    expected = [None, *(f"row é {i}" for i in range(1, 20_000))]
    assert [text for (text,) in sorted_df.collect()] == expected
    assert not find_shuffles("text", [sorted_df])
    (shuffle,) = find_shuffles("block", [sorted_df])
    assert shuffle.metrics().apply("shuffleBytesWritten").value() < 12 * 20_000
    assert sort_for_write(df.filter("place < 0"), "place").collect() == []


def test_keep_first_in_place_handles_null_keys_and_duplicates(table):
    rows = [(i, i, "single") for i in range(100)]
    rows += [
        (None, 5, "first"),
        (None, 6, "later"),
        (7, -1, "earlier"),
        (8, 8, "single"),
    ]
    wide_df = table(rows, "key long, position long, text string")
    expected = keep_first(wide_df, ["key"], ["position"]).collect()
    assert_rows(keep_first_in_place(wide_df, ["key"], ["position"]), expected)


def test_strike_deduplication_shuffles_only_candidate_duplicates(table, database):
    rows = [*map(strike, range(1, 500)), strike(500, rid="7")]
    records_df = materialize(table(rows, EXPORT_SCHEMA))
    with recorded_writes() as writes:
        assert load_strikes(database, records_df) == 499
    (deduplicated_df,) = (
        df for df in writes if {"line_no", "warning"} <= set(df.columns)
    )
    assert len(deduplicated_df.collect()) == 499
    (shuffle,) = find_shuffles("aircraft", [deduplicated_df])
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() < 20

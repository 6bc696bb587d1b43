"""Test the physical plans of job writes, simulating tables that are too large to broadcast."""

import pytest

from tablewright.operators.sieve import fetch_rows_by_id
from tablewright.plans.documents import jobs as document_jobs
from tablewright.plans.documents import queries as documents
from tablewright.plans.documents.uploads import read_delivery, write_delivery
from tablewright.plans.incidents import queries as incidents
from tablewright.plans.incidents.jobs import load_strikes
from tablewright.plans.incidents.strikes import read_strike_files
from tablewright.sources.csv_files import write_csv
from tablewright.sources.tables import read_table
from tests.comparison import assert_rows, plan_of, recorded_writes, find_shuffles


@pytest.fixture(autouse=True)
def without_broadcasts(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def assert_shuffles_prefiltered(column: str, dfs) -> None:
    (shuffle,) = find_shuffles(column, dfs)
    assert "Filter ((getbit(" in shuffle.toString()


def test_prefilter_has_few_false_positives(spark):
    wide_df = spark.range(-50_000, 50_000).selectExpr("id", "repeat(id, 3) AS payload")
    fetched_df = fetch_rows_by_id(wide_df, spark.range(-500, 500, 2), "id")
    assert_rows(fetched_df, [(i, str(i) * 3) for i in range(-500, 500, 2)])
    (shuffle,) = find_shuffles("payload", [fetched_df])
    assert shuffle.metrics().apply("shuffleRecordsWritten").value() < 1500


def test_export_is_parsed_once_and_remarks_are_prefiltered(
    spark, small_data, database, tmp_path
):
    write_csv(incidents.strike_records(spark, small_data), str(tmp_path / "csv"))
    with recorded_writes() as writes:
        load_strikes(
            database, read_strike_files(spark, str(tmp_path / "csv"), numbered=True)
        )
    assert sum(plan_of(df).count("FileScan csv") for df in writes) == 1
    assert_shuffles_prefiltered("remarks", writes)


def test_report_content_is_shuffled_at_most_once(spark, small_data, database, tmp_path):
    uploads_df = documents.report_files(spark, small_data)
    delivery_dir = str(tmp_path / "delivery")
    write_delivery(uploads_df.filter("upload_id % 2 = 0"), delivery_dir)
    with recorded_writes() as writes_from_files:
        document_jobs.ingest_uploads(
            database, read_delivery(spark, delivery_dir), delivery_dir
        )
    with recorded_writes() as writes_from_table:
        document_jobs.ingest_uploads(database, uploads_df)
    assert not find_shuffles("content", writes_from_files)
    assert max(len(find_shuffles("content", [df])) for df in writes_from_table) == 1

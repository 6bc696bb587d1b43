from unittest import mock

import pytest
from pyspark.sql.types import StructType

from tablewright.plans.invoices import jobs as invoice_jobs
from tablewright.plans.invoices import sql as invoice_sql
from tablewright.plans.media import jobs as media_jobs
from tablewright.plans.media import sql as media_sql
from tablewright.sources.catalog import BucketSpec, CatalogDatabase
from tests.comparison import assert_matches_sql, assert_rows, plan_of

TEAM_COLUMNS = "team long, name string"


@pytest.fixture
def named(spark, tmp_path) -> CatalogDatabase:
    return CatalogDatabase(spark, tmp_path.name, str(tmp_path / "O'Neil's 100% tables"))


def read_via_sql(database: CatalogDatabase, table_name: str):
    return database.spark.sql(f"SELECT * FROM {database.name}.{table_name}")


def fail_before_rename():
    return mock.patch.object(
        CatalogDatabase, "_promote_draft", side_effect=RuntimeError("stopped")
    )


def test_create_is_idempotent_and_drops_ignore_missing_tables_and_columns(named, table):
    assert not named.drop_column("teams", "name")
    named.drop("teams")
    for _ in range(2):
        named.create("teams", StructType.fromDDL(TEAM_COLUMNS))
        named.append("teams", table([("1",)], "team string"))
    assert not named.drop_column("teams", "motto")
    assert_rows(read_via_sql(named, "teams"), [(1, None)] * 2)
    named.drop("teams")
    with pytest.raises(LookupError):
        named.add_column("teams", "motto", "string")
    named.create("teams", StructType.fromDDL(TEAM_COLUMNS))
    assert read_via_sql(named, "teams").isEmpty()


def test_re_added_column_is_null_for_existing_rows(named, table):
    named.replace("teams", table([(1, "a")], TEAM_COLUMNS), BucketSpec(("team",), 3))
    assert named.drop_column("teams", "NAME")
    named.add_column("teams", "name", "decimal(18,2)")
    named.append("teams", table([(2, "1.5")], TEAM_COLUMNS))
    assert named.buckets("teams") == BucketSpec(("team",), 3)
    expected_columns = [
        ("teams", "team", 1, "bigint", 2, 2),
        ("teams", "name", 2, "decimal(18,2)", 2, 1),
    ]
    assert_rows(named.describe("teams"), expected_columns)
    assert named.drop_column("teams", "team") and named.buckets("teams") is None


def test_failed_or_interrupted_replace_loses_no_rows(named, table):
    named.replace("teams", table([(1, "old")], TEAM_COLUMNS))
    with pytest.raises(Exception, match="old"):
        named.replace("teams", named.read("teams").selectExpr("CAST(name AS int)"))
    assert_rows(read_via_sql(named, "teams"), [(1, "old")])
    with fail_before_rename(), pytest.raises(RuntimeError, match="stopped"):
        named.drop_column("teams", "name")
    assert_rows(named.read("teams"), [(1,)])
    assert_rows(read_via_sql(named, "teams"), [(1,)])


def test_drop_rejects_managed_table(named):
    named.spark.sql(f"CREATE TABLE {named.name}.owned USING parquet AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="not external"):
        named.drop("owned")
    assert_rows(named.read("owned"), [(1,)])


def test_bucketed_tables_join_without_shuffle(named, table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    invoices_df = table(
        enumerate([5.0, 5.0, 5.0, None]), "o_orderkey long, o_totalprice double"
    )
    line_items = [
        (0, 1.0, 2.0),
        (0, 1.0, 3.001),
        (1, 1.0, 5.01),
        (3, 1.0, 1.0),
        (9, 1.0, 1.0),
    ]
    line_items = table(line_items, "invoice_id long, quantity double, amount double")
    invoice_jobs.write_reconciliation_tables(named, invoices_df, line_items)
    reconciled_df = invoice_jobs.reconcile(named).select("invoice_id", "finding")
    expected = [
        *enumerate(["agrees", "differs", "no_lines", "unpriced"]),
        (9, "no_invoice"),
    ]
    assert_rows(reconciled_df, expected)
    assert "Join" in plan_of(reconciled_df) and "Exchange" not in plan_of(reconciled_df)


def test_media_store_rerun_recovers_from_interruption(spark, small_data, tmp_path):
    args = spark, small_data, "media_store", str(tmp_path)
    injected_failure = mock.patch.object(
        media_jobs, "write_discounts", side_effect=RuntimeError("stopped")
    )
    with injected_failure, pytest.raises(RuntimeError, match="stopped"):
        media_jobs.run_media_store(*args)
    assert spark.table("media_store.orders").dtypes[-1] == ("disc_price", "string")
    summary_df = media_jobs.run_media_store(*args)
    assert_matches_sql(summary_df, media_sql.MEDIA_STORE_RUN, small_data)
    assert (
        spark.sql("SHOW TABLES IN media_store").filter("NOT isTemporary").count() == 20
    )
    orders_df = spark.table("media_store.orders")
    prices_df = orders_df.select(
        "o_orderkey", "o_custkey", "o_totalprice", "disc_price"
    )
    assert_matches_sql(prices_df, invoice_sql.DISCOUNT_INVOICES, small_data)
    artist_hours_df = spark.table("media_store.media_artist_hours")
    assert_matches_sql(artist_hours_df, media_sql.ARTIST_HOURS, small_data)

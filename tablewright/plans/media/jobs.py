"""Job that builds the media store's catalog tables, including reports and discounted prices."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.invoices.jobs import with_discounts
from tablewright.plans.invoices.pricing import priced_lines
from tablewright.plans.media.reports import CATALOGUE, REPORTS
from tablewright.session import shuffle_partitions, run_concurrently
from tablewright.sources.catalog import BucketSpec, CatalogDatabase
from tablewright.sources.tables import read_table

INPUT_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "part",
    "nation",
    "region",
    *CATALOGUE,
    "workers",
)


def load_inputs(database: CatalogDatabase, inputs: str) -> None:
    """Create or replace a catalog table for each input table.

    Invoices are bucketed by their key to avoid shuffling them when joining prices.
    """
    bucket_specs = {
        "orders": BucketSpec(("o_orderkey",), shuffle_partitions(database.spark))
    }

    def load_table(table: str) -> None:
        database.replace(
            table, read_table(database.spark, inputs, table), bucket_specs.get(table)
        )

    run_concurrently(
        database.spark, *(partial(load_table, table) for table in INPUT_TABLES)
    )


def write_reports(database: CatalogDatabase) -> None:
    """Rebuild all reports from catalog tables, keeping each until its replacement is complete."""

    def write_report(table: str) -> None:
        database.replace(table, REPORTS[table](database.read))

    run_concurrently(
        database.spark, *(partial(write_report, table) for table in REPORTS)
    )


def add_empty_price_column(database: CatalogDatabase) -> None:
    """Add a null string column ``disc_price`` to the invoices, replacing it if it exists."""
    database.drop_column("orders", "disc_price")
    database.add_column("orders", "disc_price", "string")


def write_discounts(database: CatalogDatabase) -> None:
    """Write the discounted price as the last invoice column, replacing it if it exists."""
    database.drop_column("orders", "disc_price")
    lines = priced_lines(database.read("lineitem"), database.read("part"))
    database.replace("orders", with_discounts(database.read("orders"), lines))


def run_media_store(
    spark: SparkSession, inputs: str, name: str, location: str
) -> DataFrame:
    """Build the database ``name`` at ``location`` from a folder of Parquet tables, and describe it.

    The job is idempotent: every table is fully replaced, so it can be rerun after any interruption.
    """
    database = CatalogDatabase(spark, name, location)
    load_inputs(database, inputs)
    write_reports(database)
    add_empty_price_column(database)
    write_discounts(database)
    return database.describe(*INPUT_TABLES, *REPORTS)

"""Entry points over ``orders`` (invoices), ``lineitem`` and ``part`` (prices) in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.invoices import jobs, pricing
from tablewright.sources.catalog import CatalogDatabase
from tablewright.sources.database import Database
from tablewright.sources.tables import read_table


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invoice line with its amount."""
    lineitem, part = (
        read_table(spark, data_dir, name) for name in ("lineitem", "part")
    )
    return pricing.priced_lines(lineitem, part)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``priced_invoice_lines`` temp view and sum amount and quantity per invoice."""
    priced_lines(spark, data_dir).createOrReplaceTempView(pricing.LINES_VIEW)
    return pricing.aggregate_invoice_totals(spark.table(pricing.LINES_VIEW))


def invoice_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean invoice line amount."""
    return pricing.average_amount(priced_lines(spark, data_dir))


def invoice_total_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of invoice total on item count."""
    return pricing.fit_total_regression(
        pricing.aggregate_invoice_totals(priced_lines(spark, data_dir))
    )


def discount_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write discounted prices to a temporary copy of the invoices and return the updated rows."""
    database = Database.temporary(spark, "invoices")
    database.store(jobs.INVOICES, read_table(spark, data_dir, "orders"))
    jobs.write_discounts(database, priced_lines(spark, data_dir))
    invoices = database.read(jobs.INVOICES)
    return invoices.select("o_orderkey", "o_custkey", "o_totalprice", "disc_price")


def reconcile_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invoices and their totals to bucketed catalog tables and reconcile them."""
    database = CatalogDatabase.temporary(spark, "books")
    invoices = read_table(spark, data_dir, "orders")
    jobs.write_reconciliation_tables(database, invoices, priced_lines(spark, data_dir))
    return jobs.reconcile(database)

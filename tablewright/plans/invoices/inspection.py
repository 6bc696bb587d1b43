"""Ad-hoc views of the invoices and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.invoices.pricing import discounted_totals
from tablewright.plans.invoices.queries import priced_lines
from tablewright.sources.catalog import CatalogDatabase
from tablewright.sources.tables import read_table


def preview_invoices(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary invoices."""
    return read_table(spark, data_dir, "orders").limit(num_rows)


def sales_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items sold and revenue per product from the priced lines using Spark SQL."""
    return spark.sql(
        """SELECT product_id, sum(quantity) AS items_sold, sum(amount) AS revenue
        FROM {lines} GROUP BY product_id""",
        lines=priced_lines(spark, data_dir),
    )


def discount_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's total and discounted price without writing them back."""
    return discounted_totals(priced_lines(spark, data_dir))


def _create_invoice_catalog(spark: SparkSession, data_dir: str) -> CatalogDatabase:
    database = CatalogDatabase.temporary(spark, "books")
    database.replace("invoices", read_table(spark, data_dir, "orders"))
    return database


def invoices_awaiting_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the invoices to a catalog table, add a null ``disc_price`` column and read it back."""
    database = _create_invoice_catalog(spark, data_dir)
    database.add_column("invoices", "disc_price", "double")
    return database.read("invoices")


def invoices_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the invoices to a catalog table, drop any price columns and read it back."""
    database = _create_invoice_catalog(spark, data_dir)
    for column in ("o_totalprice", "disc_price"):
        database.drop_column("invoices", column)
    return database.read("invoices")

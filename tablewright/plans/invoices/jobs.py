"""Jobs that write discounted invoice prices and reconcile invoices against their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.constraints import first_failure
from tablewright.plans.invoices.pricing import (
    discounted_totals,
    aggregate_invoice_totals,
)
from tablewright.session import shuffle_partitions, run_concurrently
from tablewright.sources.catalog import BucketSpec, CatalogDatabase
from tablewright.sources.database import Database, Table

# No declared schema: the table keeps all input columns and gains disc_price.
INVOICES = Table("invoices", key=("o_orderkey",))

PRICE_TOLERANCE = 0.005


def with_discounts(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Append ``disc_price`` as the last invoice column, replacing it if it already exists.

    The value is null for invoices without priced lines.
    """
    prices = discounted_totals(lines).select(
        F.col("invoice_id").alias("o_orderkey"), "disc_price"
    )
    invoices = invoices.drop("disc_price")
    return invoices.join(prices, "o_orderkey", "left").select(
        invoices["*"], "disc_price"
    )


def write_discounts(database: Database, lines: DataFrame) -> int:
    """Overwrite the invoices with the result of ``with_discounts`` and return the row count."""
    with database.transaction() as transaction:
        return transaction.replace(
            INVOICES, with_discounts(transaction.read(INVOICES), lines)
        )


def write_reconciliation_tables(
    database: CatalogDatabase, invoices: DataFrame, lines: DataFrame
) -> None:
    """Write ``invoices`` and ``invoice_totals`` as catalog tables with matching bucketing.

    Lines are pre-aggregated so that invoices with many lines do not cause bucket skew.
    """
    num_buckets = shuffle_partitions(database.spark)
    run_concurrently(
        database.spark,
        lambda: database.replace(
            "invoices", invoices, BucketSpec(("o_orderkey",), num_buckets)
        ),
        lambda: database.replace(
            "invoice_totals",
            aggregate_invoice_totals(lines),
            BucketSpec(("invoice_id",), num_buckets),
        ),
    )


def reconcile(database: CatalogDatabase) -> DataFrame:
    """Compare each invoice's ``billed`` amount with the ``total`` of its lines, without a shuffle.

    The ``finding`` is 'no_lines', 'no_invoice' for orphaned lines, 'unpriced' if either amount is
    null, 'differs' if the amounts differ by at least half a cent, or 'agrees'.
    """
    invoice_key = F.col("o_orderkey")
    totals_key = F.col("invoice_id")
    abs_diff = F.abs(F.col("o_totalprice") - F.col("total"))
    finding = first_failure(
        {
            "no_lines": totals_key.isNull(),
            "no_invoice": invoice_key.isNull(),
            "unpriced": abs_diff.isNull(),
            "differs": abs_diff >= PRICE_TOLERANCE,
        }
    )
    joined_df = database.read("invoices").join(
        database.read("invoice_totals"), invoice_key == totals_key, "full"
    )
    return joined_df.select(
        F.coalesce(invoice_key, totals_key).alias("invoice_id"),
        F.col("o_totalprice").alias("billed"),
        "total",
        finding.otherwise("agrees").alias("finding"),
    )

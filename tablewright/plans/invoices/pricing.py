"""Invoice amounts and totals. ``lines`` must have ``invoice_id``, ``quantity`` and ``amount``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import discounted

LINES_VIEW = "priced_invoice_lines"


def priced_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Compute each line's ``amount`` as quantity times list price, or null if either is missing."""
    prices = part.select(F.col("p_partkey").alias("l_partkey"), "p_retailprice")
    return lineitem.join(prices, "l_partkey", "left").select(
        F.col("l_orderkey").alias("invoice_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").alias("quantity"),
        (F.col("l_quantity") * F.col("p_retailprice")).alias("amount"),
    )


def aggregate_invoice_totals(lines: DataFrame) -> DataFrame:
    """Return the ``total`` amount and ``number_of_items`` for each invoice."""
    return lines.groupBy("invoice_id").agg(
        F.sum("amount").alias("total"), F.sum("quantity").alias("number_of_items")
    )


def discounted_totals(lines: DataFrame) -> DataFrame:
    """Return invoice totals with ``disc_price``, discounted by 10% for more than five items."""
    discounted_price = discounted(F.col("total"), F.col("number_of_items"))
    return aggregate_invoice_totals(lines).withColumn("disc_price", discounted_price)


def average_amount(lines: DataFrame) -> DataFrame:
    """Return the mean amount rounded half-even to two decimals, or null if any amount is missing.

    Decimal arithmetic keeps row order from affecting how exact ties are rounded.
    """
    amount = F.col("amount").try_cast("decimal(28,8)")
    mean = F.when(F.count(amount) == F.count("*"), F.bround(F.avg(amount), 2))
    return lines.agg(mean.cast("double").alias("avg_ext_price"))


def fit_total_regression(invoice_totals: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of invoice total on item count in a single pass."""
    y, x = F.col("total"), F.col("number_of_items")
    # Detect constant columns with min/max, since their computed variance may not be exactly zero.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return invoice_totals.dropna(subset=["total", "number_of_items"]).agg(
        F.count("*").alias("num_invoices"),
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
    )

"""Streaming job that prices invoices from their line items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.joins import find_matching_stored_rows
from tablewright.plans.invoices.pricing import discounted_totals, priced_lines
from tablewright.sources.database import Database, Table, Transaction
from tablewright.sources.ledger import get_existing_rows
from tablewright.sources.scratch import materialize
from tablewright.streaming import sink

LINE_COLUMNS = "l_orderkey bigint, l_partkey bigint, l_quantity double"

INVOICE_PRICES = Table(
    "invoice_prices",
    "invoice_id bigint, total double, number_of_items double, disc_price double",
    key=("invoice_id",),
)


def _price_batch(
    part: DataFrame, transaction: Transaction, lineitem: DataFrame
) -> None:
    transaction.create(INVOICE_PRICES)
    lineitem = materialize(lineitem, transaction.spark)
    join_keys = lineitem.selectExpr(
        "l_orderkey AS invoice_id", "l_partkey AS p_partkey"
    )
    lines = priced_lines(
        lineitem, find_matching_stored_rows(part, join_keys, ["p_partkey"])
    ).drop("product_id")
    existing_invoices = get_existing_rows(transaction, INVOICE_PRICES, join_keys)
    running_totals = existing_invoices.selectExpr(
        "invoice_id", "number_of_items AS quantity", "total AS amount"
    )
    transaction.upsert(
        INVOICE_PRICES, discounted_totals(lines.unionByName(running_totals))
    )


def price_invoices(
    database: Database, inbox: str, part: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each invoice's total and discounted price as its line items arrive.

    The stored total is treated as an extra line item in the batch. A streaming aggregation would
    disable adaptive query execution and leave the price join skewed on best-selling products.
    """
    lineitem = sink.read_folder_stream(database.spark, inbox, LINE_COLUMNS)
    price_batch = partial(_price_batch, part)
    return sink.start(
        lineitem, database, "invoice_lines", price_batch, [INVOICE_PRICES], every
    )

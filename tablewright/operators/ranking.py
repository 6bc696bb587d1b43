"""Top-k selection, ordered deduplication and filters against a column's maximum or mean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k_per_group(
    rows: DataFrame, key: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``place``.

    Spark applies the limit both before and after the shuffle, so each task sends at most ``k``
    rows per key and a hot key never overloads a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    top_df = rows.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_df.withColumn("place", F.col("place").cast("long"))


def keep_first(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    return top_k_per_group(rows, key, order, 1).drop("place")


def top_k_rows(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in ``place``. The window runs after the limit."""
    row_number = F.row_number().over(Window.orderBy(*order)).cast("long")
    return rows.orderBy(*order).limit(k).select(row_number.alias("place"), "*")


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression that selects the value with the highest integer weight.

    Ties are broken by adding a hash of the value as a fraction. This makes the result
    deterministic and, unlike taking the maximum of a struct, requires no sort.
    """
    return F.max_by(value_col, F.col(weight_col) + F.xxhash64(value_col) / 2.0**65)


def filter_max_rows(rows: DataFrame, measure: str) -> DataFrame:
    """Return all rows where ``measure`` equals its overall maximum."""
    return rows.filter(F.col(measure) == rows.agg(F.max(measure)).scalar())


def filter_above_average(rows: DataFrame, measure: str) -> DataFrame:
    """Return the rows where ``measure`` is strictly above its overall mean."""
    return rows.filter(F.col(measure) > rows.agg(F.avg(measure)).scalar())


def filter_below_average(rows: DataFrame, measure: str) -> DataFrame:
    """Return the rows where ``measure`` is strictly below its overall mean."""
    return rows.filter(F.col(measure) < rows.agg(F.avg(measure)).scalar())

"""Profile the columns of a raw text table before loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_integer
from tablewright.functions.text import blank_if_null
from tablewright.sources.csv_files import MISSING_TOKEN
from tablewright.sources.tables import literal_table

COUNTS = ("num_rows", "num_blank", "num_missing", "num_distinct", "num_integers")

# Longer values are grouped by their SHA-256 hash to avoid shuffling long strings.
MAX_SHUFFLED_BYTES = 31


def _count_distinct_values(df: DataFrame, row_number_col: str) -> DataFrame:
    """Return ``kind``, ``length``, ``count`` and ``first`` row per column and distinct value."""
    column_names = df.drop(row_number_col).columns
    cells = F.array(
        *(blank_if_null(f"`{name.replace('`', '``')}`") for name in column_names)
    )
    cell = F.col("cell")
    kind = (
        F.when(cell == "", "blank")
        .when(cell == MISSING_TOKEN, "missing")
        .when(parse_integer(cell).isNotNull(), "integer")
        .otherwise("text")
    )
    is_long = F.octet_length(cell) > MAX_SHUFFLED_BYTES
    value_key = F.when(is_long, F.unhex(F.sha2(cell, 256))).otherwise(
        cell.cast("binary")
    )
    return (
        df.select(F.col(row_number_col).alias("row"), cells.alias("cells"))
        .select("row", F.posexplode("cells").alias("at", "cell"))
        .groupBy(
            "at",
            kind.alias("kind"),
            F.length(cell).cast("long").alias("length"),
            value_key,
        )
        .agg(F.count("*").alias("count"), F.min("row").alias("first"))
    )


def profile_columns(df: DataFrame, row_number_col: str) -> DataFrame:
    """Return blank, missing and distinct counts, inferred type and max length per text column.

    A cell is blank if null or empty, missing if ``NA``, and a value otherwise. A column is inferred
    as 'integer' if all its values are integers; ``first_text_row`` is the first row with any other
    value. Cells are pre-aggregated by value before the shuffle, so frequent values cause no skew.
    """
    kind = F.col("kind")
    is_value = kind.isin("integer", "text")

    def count_cells(cell_kind: str) -> Column:
        return F.sum(F.when(kind == cell_kind, F.col("count")))

    count_exprs = (
        F.sum("count"),
        count_cells("blank"),
        count_cells("missing"),
        F.count_if(is_value),
        count_cells("integer"),
    )
    longest = F.min(
        F.when(is_value, F.struct((-F.col("length")).alias("shortfall"), "first"))
    )
    by_column = _count_distinct_values(df, row_number_col).groupBy(
        (F.col("at") + 1).alias("position")
    )
    stats_df = by_column.agg(
        *(expr.alias(name) for name, expr in zip(COUNTS, count_exprs)),
        F.min(F.when(kind == "text", F.col("first"))).alias("first_text_row"),
        F.max(F.when(is_value, kind)).alias("inferred_type"),
        (-longest["shortfall"]).alias("max_length"),
        longest["first"].alias("longest_row"),
    )
    indexed_names = enumerate(df.drop(row_number_col).columns, 1)
    columns_df = literal_table(
        df.sparkSession, indexed_names, "position long, column_name string"
    )
    profile_df = columns_df.join(stats_df, "position", "left").select(
        "column_name", *stats_df.columns
    )
    return profile_df.fillna(dict.fromkeys(COUNTS, 0) | {"inferred_type": "empty"})

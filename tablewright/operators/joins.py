"""Null-safe equi-joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``other`` on ``key`` using null-safe equality, keeping one copy of the join key.

    Also use this to join rows to their own group aggregates. Adaptive query execution only splits
    a skewed partition if both sides come directly from a shuffle. A regular join would reuse the
    aggregate's partitioning and leave the hot key in one task, whereas a null-safe join hashes
    different expressions and reshuffles the small, aggregated side.
    """
    aliases = {name: f"_other_{i}" for i, name in enumerate(key)}
    join_expr = F.expr(
        " AND ".join(f"`{name}` <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(other.withColumnsRenamed(aliases), join_expr, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame, key: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Add named group aggregates to each row. A window would send a hot key to a single task."""
    agg_df = df.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return lookup(df, agg_df, key)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``."""
    return lookup(df, keys_df.select(*key), key, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``keys_df``."""
    return lookup(df, keys_df.select(*key), key, "left_anti")


def find_matching_stored_rows(
    stored_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key exists in the incoming batch.

    Spark cannot broadcast the preserved side of an outer or anti join, so joining a small batch
    to a large table that way would shuffle the table. Prefiltering the table only requires a scan.
    """
    return semi_join(stored_df, batch_df.select(*key).distinct(), key)


def find_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the stored table, which may be much larger."""
    return anti_join(batch_df, find_matching_stored_rows(stored_df, batch_df, key), key)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

"""Inserts, updates, deletes and schema changes, as functions from one table version to the next."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class Mutation(NamedTuple):
    """The next table version, with ``old`` and ``new`` structs for every matched row."""

    table: DataFrame
    changes: DataFrame


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Prepare rows for insert: match columns by name, cast types and set missing ones to null."""
    source_types = {field.name: field.dataType for field in df.schema}
    unknown = source_types.keys() - set(schema.names)
    if unknown:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown))}")

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return f"`{field.name}`"
        source = F.col(f"`{field.name}`") if field.name in source_types else F.lit(None)
        return source.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a new column of the given type, filled with nulls."""
    if name.lower() in (column.lower() for column in df.columns):
        raise ValueError(f"the table already has a column {name}")
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> Mutation:
    """Update matching rows. The condition and assignments are evaluated against the old row.

    Every matched row is reported as a change, even if its values stay the same.
    """
    schema = df.schema
    updates = {
        name: value.cast(schema[name].dataType) for name, value in assignments.items()
    }
    new_row = [
        updates.get(name, F.col(f"`{name}`")).alias(name) for name in schema.names
    ]
    return Mutation(
        df.withColumns(
            {
                name: F.when(condition, value).otherwise(F.col(f"`{name}`"))
                for name, value in updates.items()
            }
        ),
        df.filter(condition).select(
            F.struct("*").alias("old"), F.struct(*new_row).alias("new")
        ),
    )


def delete_where(df: DataFrame, condition: Column) -> Mutation:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    null_row = F.lit(None).cast(df.schema)
    return Mutation(
        df.filter(~condition.eqNullSafe(True)),
        df.filter(condition).select(F.struct("*").alias("old"), null_row.alias("new")),
    )


class RestrictedDeleteResult(NamedTuple):
    """The next version of a parent table, with the delete outcome for every matched key."""

    table: DataFrame
    decisions: DataFrame


def delete_unreferenced_where(
    parent_df: DataFrame,
    key: str,
    condition: Column,
    child_dfs: Mapping[str, DataFrame],
) -> RestrictedDeleteResult:
    """Delete matching parent rows that are not referenced by any child row.

    ``child_dfs`` maps a name to a DataFrame containing only a child table's foreign key column.
    ``decisions`` contains the key, a child row count under each of those names, and ``deleted``.
    """
    decisions = parent_df.filter(condition).select(key)
    for name, child_df in child_dfs.items():
        counts_df = child_df.toDF(key).groupBy(key).agg(F.count("*").alias(name))
        decisions = decisions.join(counts_df, key, "left").fillna(0, [name])
    decisions = decisions.withColumn(
        "deleted", sum(map(F.col, child_dfs), F.lit(0)) == 0
    )
    remaining_df = parent_df.join(decisions.filter("deleted"), key, "left_anti")
    return RestrictedDeleteResult(remaining_df, decisions)

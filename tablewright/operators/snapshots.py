"""Derive the changes between two snapshots of a table that has no change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed record. ``key`` must be unique and non-null in both snapshots.

    ``dml_type`` is 'INSERT', 'UPDATE' or 'DELETE'. The ``old`` and ``new`` structs hold the non-key
    columns, or are null where the key is absent. ``changed_columns`` lists the columns modified by
    an update. Values are compared exactly, using null-safe equality.
    """
    value_cols = old.drop(*key).columns
    values = F.struct(*(f"`{name}`" for name in value_cols))
    joined = old.select(*key, values.alias("old")).join(
        new.select(*key, values.alias("new")), list(key), "full"
    )
    before, after = F.col("old"), F.col("new")
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_cols
    )
    dml_type = (
        F.when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return joined.filter(~before.eqNullSafe(after)).withColumns(
        {
            "dml_type": dml_type,
            "changed_columns": F.when(
                dml_type == "UPDATE", F.array_compact(F.array(*changed_cols))
            ),
        }
    )

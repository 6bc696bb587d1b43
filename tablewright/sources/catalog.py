"""Manage Spark catalog tables that can be queried with plain SQL, without this library.

Parquet tables cannot drop a column or be overwritten by a query that reads them, and an interrupted
overwrite loses the table. Each new version is therefore written to a staging table in its own
directory and renamed only once complete. If a job fails during the swap, the completed staging
table remains and is promoted the next time the table is accessed.

Tables are external, so dropping or replacing one deletes no files. Managed tables can be read and
appended to, but are never dropped. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.joins import union_all
from tablewright.operators.mutations import conform_to_schema
from tablewright.sources import filesystem
from tablewright.sources.scratch import scratch_folder
from tablewright.sources.tables import empty_table

STAGING_SUFFIX = "__draft"


class BucketSpec(NamedTuple):
    """Bucketing layout: rows are hashed into ``count`` files by ``key``, which should not be skewed.

    Tables with the same bucket count can be joined and grouped on their keys without a shuffle.
    """

    key: tuple[str, ...]
    count: int


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _repartition_by_buckets(df: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    return df.repartition(buckets.count, *buckets.key) if buckets else df


class CatalogDatabase:
    """The database ``name`` in the session catalog, created at ``location`` if it is missing."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.name = spark, name
        self._location = filesystem.absolute_path(spark, str(location))
        escaped = self._location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION '{escaped}'"
        )

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> CatalogDatabase:
        """Create a database in shared scratch storage, which lasts until the application exits."""
        return cls(spark, f"{prefix}_{uuid4().hex}", scratch_folder(spark, prefix))

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def exists(self, table: str) -> bool:
        """Return whether the table exists, first completing any interrupted table swap."""
        if not self._is_listed(table) and self._is_listed(table + STAGING_SUFFIX):
            self._promote_draft(table)
        return self._is_listed(table)

    def read(self, table: str) -> DataFrame:
        """Read the table with ``spark.table``."""
        return self.spark.table(self._existing(table))

    def create(
        self, table: str, schema: StructType, buckets: BucketSpec | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(table):
            self.replace(table, empty_table(self.spark, schema), buckets)

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        self._unlist(table + STAGING_SUFFIX)
        self._unlist(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows by column name, casting types and filling missing columns with null."""
        df = conform_to_schema(df, self.read(table).schema)
        _repartition_by_buckets(df, self.buckets(table)).write.insertInto(
            self.qualified(table)
        )

    def replace(
        self, table: str, df: DataFrame, buckets: BucketSpec | None = None
    ) -> None:
        """Overwrite the table's data and schema with ``df``, which may read from the same table.

        Existing bucketing is preserved unless ``buckets`` is given or ``df`` lacks a bucket column.
        """
        if self.exists(table):
            self._require_external(table)
            current_buckets = self.buckets(table)
            if (
                not buckets
                and current_buckets
                and set(current_buckets.key) <= set(df.columns)
            ):
                buckets = current_buckets
        writer = _repartition_by_buckets(df, buckets).write.format("parquet")
        if buckets:
            writer = writer.bucketBy(buckets.count, *buckets.key).sortBy(*buckets.key)
        staging_table = table + STAGING_SUFFIX
        folder = f"{self._location}/{table}/{uuid4().hex}"
        self._unlist(staging_table)
        writer.saveAsTable(self.qualified(staging_table), path=folder)
        self._unlist(table)
        self._promote_draft(table)

    def add_column(self, table: str, column: str, data_type: str) -> None:
        """Append a column that is null for existing rows. This is a metadata-only change."""
        definition = f"{_quote_identifier(column)} {data_type}"
        self.spark.sql(
            f"ALTER TABLE {self._existing(table)} ADD COLUMNS ({definition})"
        )

    def drop_column(self, table: str, column: str) -> bool:
        """Drop a column if both it and the table exist, and return whether it was dropped.

        The table is rewritten so old values cannot reappear if the column is added again.
        """
        if not self.exists(table):
            return False
        df = self.read(table)
        has_column = column.lower() in map(str.lower, df.columns)
        if has_column:
            self.replace(table, df.drop(column))
        return has_column

    def buckets(self, table: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        metadata = self._details(table)
        if "num_buckets" not in metadata:
            return None
        return BucketSpec(
            tuple(metadata["bucket_columns"]), int(metadata["num_buckets"])
        )

    def describe(self, *tables: str) -> DataFrame:
        """Return each column's position, type and non-null count, with its table's row count."""
        return union_all([self._columns_of(table) for table in tables])

    def _columns_of(self, table: str) -> DataFrame:
        df = self.read(table)
        names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
        counts = F.array(
            *(F.count(_quote_identifier(name)) for name in df.columns)
        ).alias("counts")
        stats = df.agg(F.count("*").alias("row_count"), counts)
        return stats.select("row_count", F.posexplode("counts")).select(
            F.lit(table).alias("table_name"),
            F.get(names, "pos").alias("column_name"),
            (F.col("pos") + 1).cast("long").alias("position"),
            F.get(types, "pos").alias("data_type"),
            "row_count",
            F.col("col").alias("num_values"),
        )

    def _existing(self, table: str) -> str:
        if not self.exists(table):
            raise LookupError(f"there is no table {table} in {self.name}")
        return self.qualified(table)

    def _is_listed(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _details(self, table: str) -> dict:
        (row,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        ).collect()
        return json.loads(row[0])

    def _require_external(self, table: str) -> None:
        if self._details(table)["type"] != "EXTERNAL":
            raise ValueError(
                f"{self.qualified(table)} is not external, and would lose its files"
            )

    def _unlist(self, table: str) -> None:
        if self._is_listed(table):
            self._require_external(table)
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _promote_draft(self, table: str) -> None:
        staging_table = self.qualified(table + STAGING_SUFFIX)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.qualified(table)}")

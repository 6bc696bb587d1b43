"""A folder of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway, and a table and its audit
log are two separate writes. So every write goes to a new folder, and a job commits by publishing a
small JSON manifest that lists each table's folders. Readers use the latest manifest and never see
uncommitted data. Only one writer at a time is supported, and files are never deleted.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tablewright.operators.constraints import (
    IntegrityError,
    any_null,
    key_counts,
    find_missing_parent_keys,
)
from tablewright.operators.joins import lookup, find_matching_stored_rows, union_all
from tablewright.operators.mutations import conform_to_schema
from tablewright.session import is_broadcast
from tablewright.sources import filesystem
from tablewright.sources.scratch import scratch_folder
from tablewright.sources.tables import empty_table

log = logging.getLogger(__name__)

# An upsert rewrites the table once it has this many patches and they make up half of its rows.
COMPACTION_THRESHOLD = 16
# Compaction skips any folder with at least this many rows, and all folders written before it.
SETTLED_ROWS = 2**20


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    ``columns`` is a DDL schema whose ``not null`` constraints are enforced. If it is omitted, the
    table takes the schema of the DataFrame that replaces it. ``foreign_keys`` pairs each column
    with the table it references. Upserts and deletes match rows on ``match_on``, which defaults to
    the key. The ``partition_by`` columns must be functionally dependent on the key.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, Table], ...] = ()
    match_on: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    def own_columns(self, df: DataFrame) -> DataFrame:
        """Drop any columns that are not in this table's schema."""
        return df.select(*(name for name in df.columns if name in self.names))

    def regrouped(self, df: DataFrame) -> DataFrame:
        """Rebalance rows from many small folders to reduce the number of output files."""
        return df.hint("rebalance", *self.partition_by)


@dataclass
class _TableManifest:
    """A table's folders and their row counts. Keys in ``patches`` supersede earlier rows."""

    schema: dict
    folders: dict[str, int] = field(default_factory=dict)
    patches: dict[str, int] = field(default_factory=dict)
    writes: int = 0
    greatest_key: int | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def take_recent(self) -> _TableManifest:
        """Remove and return the folders written after the last one to reach ``SETTLED_ROWS``."""
        row_counts = self.folders | self.patches
        write_ids = {
            folder: int(re.match(r"_write=(\d+)", folder)[1]) for folder in row_counts
        }
        cutoff = max(
            (
                write_ids[name]
                for name in row_counts
                if row_counts[name] >= SETTLED_ROWS
            ),
            default=0,
        )
        folders, patches = (
            {
                folder: counts.pop(folder)
                for folder in list(counts)
                if write_ids[folder] > cutoff
            }
            for counts in (self.folders, self.patches)
        )
        return _TableManifest(self.schema, folders, patches)


class Snapshot:
    """The tables as of one commit, along with the job checkpoints stored in ``marks``."""

    def __init__(self, database: Database, version: int):
        self.spark = database.spark
        self._root = database.root
        state = {"tables": {}, "marks": {}}
        if version:
            state = json.loads(
                filesystem.read_text(self.spark, database.commit_file(version))
            )
        self._tables = {
            name: _TableManifest(**manifest)
            for name, manifest in state["tables"].items()
        }
        self.marks: dict[str, int | str | None] = state["marks"]

    def exists(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table, **partition_filters: Column | list) -> DataFrame:
        """Return the table's current rows, optionally filtered by partition column values."""
        return self._current(table, self._stored(table), **partition_filters)

    def is_unwritten(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not self._stored(table).folders

    def greatest_key(self, table: Table) -> int:
        """Return the maximum integer key written since the table was last replaced, or 0."""
        return self._stored(table).greatest_key or 0

    def folders_in_use(self) -> list[str]:
        """List the data folders that this commit references, which a retention job must keep."""
        return sorted(
            f"{self._root}/{name}/{folder}"
            for name, manifest in self._tables.items()
            for folder in manifest.folders | manifest.patches
        )

    def to_json(self) -> str:
        tables = {name: asdict(manifest) for name, manifest in self._tables.items()}
        return json.dumps({"tables": tables, "marks": self.marks})

    def _stored(self, table: Table) -> _TableManifest:
        if not self.exists(table):
            raise LookupError(f"there is no table {table.name} in {self._root}")
        return self._tables[table.name]

    def _current(
        self, table: Table, manifest: _TableManifest, **partition_filters: Column
    ) -> DataFrame:
        df = self._scan(table, manifest.folders, **partition_filters)
        if manifest.patches:
            merge_key = table.match_on or table.key
            patches_df = self._scan(table, manifest.patches, **partition_filters)
            latest_df = patches_df.groupBy(*merge_key).agg(
                F.max("_write").alias("_latest")
            )
            df = lookup(df, latest_df, merge_key, "left").filter(
                "_latest IS NULL OR _write >= _latest"
            )
        return df.select(*(f"`{name}`" for name in manifest.columns.names))

    def _scan(
        self, table: Table, folders: Collection[str], **partition_filters: Column
    ) -> DataFrame:
        schema = (
            self._stored(table).columns.add("_write", "long").add("_attempt", "string")
        )
        if not folders:
            return empty_table(self.spark, schema)
        base_path = f"{self._root}/{table.name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        for name, values in partition_filters.items():
            df = df.filter(F.col(name).isin(values))
        return df


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Each write returns its row count."""

    def __init__(self, database: Database, version: int):
        super().__init__(database, version)
        self._written: set[str] = set()

    def create(self, *tables: Table) -> None:
        """Create the tables that do not exist yet."""
        for table in tables:
            self._tables.setdefault(
                table.name, _TableManifest(table.schema.jsonValue())
            )

    def drop(self, *tables: Table) -> None:
        """Drop the tables if they exist."""
        for table in tables:
            self._tables.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        schema = table.schema if table.columns else df.schema.toNullable()
        self._tables[table.name] = _TableManifest(schema.jsonValue())
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> int:
        """Insert rows by column name, casting types and filling missing columns with null."""
        new_folders = self._write_rows(table, df)
        self._stored(table).folders |= new_folders
        return sum(new_folders.values())

    def upsert(self, table: Table, df: DataFrame) -> int:
        """Upsert rows using merge-on-read, writing only the new rows unless compaction is due."""
        manifest = self._stored(table)
        new_folders = self._write_rows(table, df)
        if manifest.folders:
            manifest.patches |= new_folders
        manifest.folders |= new_folders
        mostly_patches = 2 * sum(manifest.patches.values()) >= sum(
            manifest.folders.values()
        )
        if mostly_patches and len(manifest.patches) >= COMPACTION_THRESHOLD:
            self.replace(table, self.read(table))
        return sum(new_folders.values())

    def delete(self, table: Table, keys: DataFrame) -> int:
        """Delete the rows that match ``keys``, writing only the keys as tombstones."""
        manifest = self._stored(table)
        new_folders, _ = self._write(
            table, conform_to_schema(keys, manifest.columns), []
        )
        manifest.patches |= new_folders
        return sum(new_folders.values())

    def compact(self, table: Table) -> None:
        """Compact the table's small, recent folders into one without reading the older ones."""
        manifest = self._stored(table)
        recent = manifest.take_recent()
        if recent.patches and manifest.folders:
            match_columns = (*(table.match_on or table.key), *table.partition_by)
            self.delete(
                table,
                self._scan(table, recent.patches).select(*match_columns).distinct(),
            )
        if recent.folders:
            self.append(table, table.regrouped(self._current(table, recent)))

    def check_keys(self, *tables: Table, all_rows: bool = False) -> None:
        """Raise ``IntegrityError`` on duplicate keys or foreign key violations.

        Only rows written in this transaction are checked unless ``all_rows`` is set.
        """
        violations = {}
        for table in tables:
            df, counts_df = self._to_check(table, all_rows)
            violations[f"repeated keys in {table.name}"] = counts_df.filter(
                "row_count > 1"
            )
            for column, parent in table.foreign_keys:
                missing_df = find_missing_parent_keys(
                    df, column, self.read(parent).select(*parent.key)
                )
                violations[
                    f"values of {table.name}.{column} missing from {parent.name}"
                ] = missing_df
        labelled_dfs = [
            invalid_df.select(F.lit(rule).alias("rule"))
            for rule, invalid_df in violations.items()
        ]
        violation_counts = union_all(labelled_dfs).groupBy("rule").count().collect()
        if violation_counts:
            raise IntegrityError(
                "; ".join(f"{count} {rule}" for rule, count in sorted(violation_counts))
            )

    def _to_check(self, table: Table, all_rows: bool) -> tuple[DataFrame, DataFrame]:
        """Return the rows to validate and the table-wide ``row_count`` for each of their keys."""
        manifest = self._stored(table)
        df = self.read(table)
        new_folders = manifest.folders.keys() & self._written
        if not all_rows and len(new_folders) < len(manifest.folders):
            new_df = self._scan(table, new_folders)
            if not manifest.patches and not is_broadcast(new_df.select(*table.key)):
                # Filtering the table first would still shuffle every key, and new keys three times.
                existing_df = self._scan(table, manifest.folders.keys() - new_folders)
                flagged_df = new_df.selectExpr("*", "true AS _is_new").union(
                    existing_df.selectExpr("*", "false")
                )
                counts_df = flagged_df.groupBy(*table.key).agg(
                    F.count("*").alias("row_count"),
                    F.bool_or("_is_new").alias("_is_new"),
                )
                return new_df, counts_df.filter("_is_new")
            df = find_matching_stored_rows(df, new_df, table.key)
        return df, key_counts(df, table.key)

    def _write_rows(self, table: Table, df: DataFrame) -> dict[str, int]:
        manifest = self._stored(table)
        schema = manifest.columns
        required_columns = [column.name for column in schema if not column.nullable]
        metric_exprs = (
            [F.count_if(any_null(required_columns)).alias("incomplete")]
            if required_columns
            else []
        )
        if [schema[name].dataType for name in table.key] == [LongType()]:
            metric_exprs.append(F.max(*table.key).alias("greatest_key"))
        new_folders, metrics = self._write(
            table, conform_to_schema(df, schema), metric_exprs
        )
        if metrics.get("incomplete"):
            raise IntegrityError(
                f"{metrics['incomplete']} rows of {table.name} lack one of {', '.join(required_columns)}"
            )
        max_keys = {manifest.greatest_key, metrics.get("greatest_key")} - {None}
        manifest.greatest_key = max(max_keys, default=None)
        return new_folders

    def _write(
        self, table: Table, df: DataFrame, metric_exprs: list
    ) -> tuple[dict[str, int], dict]:
        manifest = self._stored(table)
        folder = f"_write={manifest.writes + 1}/_attempt={uuid4().hex}"
        # Observe metrics in the write stage, where retried tasks are not double-counted.
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"), *metric_exprs)
        if table.partition_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.key)
        df.write.partitionBy(*table.partition_by).parquet(
            f"{self._root}/{table.name}/{folder}"
        )
        metrics = observation.get
        log.info("wrote %d rows for %s/%s", metrics["rows"], self._root, table.name)
        if not metrics["rows"]:
            return {}, metrics
        manifest.writes += 1
        self._written.add(folder)
        return {folder: metrics["rows"]}, metrics


class Database:
    """The tables under one root folder, which is created by the first transaction."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._known_version = 0

    @classmethod
    def temporary(cls, spark: SparkSession, label: str) -> Database:
        """Create a database in the shared scratch folder that lasts until the application exits."""
        return cls(spark, scratch_folder(spark, label))

    def commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def version(self) -> int:
        """Return the latest commit version, using exponential search to limit file lookups."""
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self.commit_file(self._known_version + step)
            ):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.version())

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the writes in the ``with`` block atomically, unless it raises an exception."""
        version = self.version()
        transaction = Transaction(self, version)
        initial_state = transaction.to_json()
        yield transaction
        final_state = transaction.to_json()
        if final_state != initial_state:
            filesystem.publish(
                self.spark, self.commit_file(version + 1), final_state.encode()
            )
            log.info("published version %d of %s", version + 1, self.root)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored rows."""
        with self.transaction() as transaction:
            transaction.replace(table, df)
        return transaction.read(table)

    def compact(self, *tables: Table) -> None:
        """Compact each table's small, recent folders in a single transaction."""
        with self.transaction() as transaction:
            for table in tables:
                transaction.compact(table)

    def row_counts(self, *tables: Table) -> DataFrame:
        """Return each table's ``table_name`` and ``row_count``, computed from its data files."""
        snapshot = self.snapshot()
        return union_all(
            [
                snapshot.read(table).agg(
                    F.lit(table.name).alias("table_name"),
                    F.count("*").alias("row_count"),
                )
                for table in tables
            ]
        )

    def create_views(self, *tables: Table) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        snapshot = self.snapshot()
        for table in tables:
            snapshot.read(table).createOrReplaceTempView(table.name)

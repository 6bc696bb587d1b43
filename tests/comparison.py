"""Helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from math import isclose
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def collect_row_counts(frame: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(tuple(row) for row in frame.collect())


def assert_rows(frame: DataFrame, expected) -> None:
    """Assert the rows equal ``expected`` in any order, with 1e-9 relative tolerance for floats."""
    actual = sorted((tuple(row) for row in frame.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    with connect(data_dir) as connection:
        columns = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected_dtypes = [
            (name, SPARK_TYPES.get(dtype.lower(), dtype.lower()))
            for name, dtype, *_ in columns
        ]
        assert (
            frame.dtypes == expected_dtypes
        ), f"got {frame.dtypes}, expected {expected_dtypes}"
        assert_rows(frame, connection.sql(sql).fetchall())


def snapshot_tables(database, *tables) -> list[Counter]:
    """Collect the rows of the given tables, for comparing two states of a database."""
    return [collect_row_counts(database.read(table)) for table in tables]


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that any thread writes as Parquet while the context is active."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield written_dfs


def _find_plan_nodes(frames, name_prefix: str) -> list:
    nodes = [frame._jdf.queryExecution().executedPlan() for frame in frames]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def find_shuffles(column: str, frames) -> list:
    """Return the Exchange nodes whose schema includes ``column``."""
    return [
        node
        for node in _find_plan_nodes(frames, "Exchange")
        if column in [*node.schema().fieldNames()]
    ]


def count_files_read(frame: DataFrame) -> int:
    """Count the Parquet files scanned by a DataFrame that has already been collected."""
    return sum(
        scan.metrics().apply("numFiles").value()
        for scan in _find_plan_nodes([frame], "Scan parquet")
    )

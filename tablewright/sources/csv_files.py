"""Read and write CSV files with a header and RFC 4180 quoting, comma-delimited UTF-8 by default.

Fields may contain line breaks, so Spark's built-in reader uses a single task per file. Large files,
and files that need row numbers, are read in parallel splits instead; see ``csv_splits``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.text import blank_if_null
from tablewright.sources.csv_splits import (
    CsvFormat,
    read_first_line,
    detect_line_ending,
    read_rows,
)
from tablewright.sources.file_order import InputFiles, Paths

# Sentinel for a missing value, as opposed to an empty string.
MISSING_TOKEN = "NA"

ROWS_PER_FILE = 1_000_000

# Split-based reads take two passes, so they are only worthwhile above this many splits per file.
MIN_PARALLEL_SPLITS = 2

DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Validate headers against the schema so mismatched columns fail instead of being silently misread.
READ_OPTIONS = {**DIALECT, "multiLine": True, "enforceSchema": False}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV files to a new directory."""
    rows.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(
    spark: SparkSession,
    path: Paths,
    schema_ddl: str,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read CSV files whose header matches ``schema_ddl``. Empty fields are read as null."""
    files = InputFiles(spark, path)
    schema = StructType.fromDDL(schema_ddl)
    all_files_small = files.largest_bytes <= MIN_PARALLEL_SPLITS * files.split_bytes
    # Spark's reader normalizes other line endings to LF, even inside quoted fields.
    if all_files_small and csv_format.is_utf8 and detect_line_ending(files) == "\n":
        return spark.read.options(**READ_OPTIONS).csv(
            path, schema, csv_format.delimiter
        )
    df = read_rows(files, schema.names, csv_format, DIALECT, is_declared=True).select(
        "cells.*"
    )
    typed_columns = (df[i].try_cast(field.dataType) for i, field in enumerate(schema))
    return df.select(*typed_columns).toDF(*schema.names)


def _read_header(files: InputFiles, csv_format: CsvFormat) -> list[str]:
    """Return the column names from the header.

    Spark supports few encodings, so non-UTF-8 headers are read as Latin-1, which preserves the raw
    bytes, and then decoded with the actual encoding.
    """
    # When reading a header in multiLine mode, Spark treats brackets in file names as glob patterns.
    first_line = read_first_line(files)
    options = READ_OPTIONS | {
        "multiLine": not first_line or first_line.count(b'"') % 2 == 1
    }
    reader = files.listing.sparkSession.read.options(
        **options, sep=csv_format.delimiter
    )
    if csv_format.is_utf8:
        return reader.csv(files.path).columns
    names = reader.csv(files.path, encoding="ISO-8859-1").columns
    return [
        name.encode("latin-1").decode(csv_format.encoding, "replace") for name in names
    ]


def read_unnumbered_csv(
    spark: SparkSession,
    path: Paths,
    row_number_col: str,
    required_columns: Iterable[str] = (),
    header: Sequence[str] = (),
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Read all columns as strings and add ``row_number_col``, numbering the rows in file order.

    Column names come from ``header`` if provided, otherwise from the files' header row.
    """
    files = InputFiles(spark, path)
    names = list(header) or _read_header(files, csv_format)
    missing_columns = [name for name in required_columns if name not in names]
    if missing_columns or not names:
        raise ValueError(
            f"the header of {path} lacks {', '.join(missing_columns) or 'columns'}"
        )
    df = read_rows(files, names, csv_format, DIALECT, is_declared=bool(header))
    fields = df.schema["cells"].dataType.names
    columns = (
        df["cells"][f].alias(name)
        for f, name in zip(fields, names)
        if name != row_number_col
    )
    return df.select(F.col("number").alias(row_number_col), *columns)


def cell_text(column: Column) -> Column:
    """Map empty fields to '' and ``MISSING_TOKEN`` to null, leaving other values unchanged."""
    return F.nullif(blank_if_null(column), F.lit(MISSING_TOKEN))

"""Jobs that profile source files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablewright.operators.profiling import profile_columns
from tablewright.operators.xml_paths import path_inventory
from tablewright.sources.csv_files import read_unnumbered_csv
from tablewright.sources.csv_splits import CsvFormat
from tablewright.sources.database import Database, Table
from tablewright.sources.xml_files import read_xml_records

COLUMN_PROFILE = Table("column_profile", key=("column_name",))
PATH_INVENTORY = Table("path_inventory", key=("path",))


def profile_csv(
    database: Database, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Store and return a profile of every column in the CSV header."""
    df = read_unnumbered_csv(database.spark, path, "_row_number", csv_format=csv_format)
    return database.store(COLUMN_PROFILE, profile_columns(df, "_row_number"))


def build_xml_path_inventory(database: Database, path: str) -> DataFrame:
    """Store and return an inventory of the paths in XML records, regardless of their tags."""
    return database.store(
        PATH_INVENTORY, path_inventory(read_xml_records(database.spark, path))
    )

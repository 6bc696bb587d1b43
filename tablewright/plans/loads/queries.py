"""Entry point for loading the strike export and publications from files without row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.joins import union_all
from tablewright.operators.ordering import with_ordinal
from tablewright.plans.incidents.jobs import load_strikes
from tablewright.plans.incidents.queries import strike_records
from tablewright.plans.incidents.schema import INCIDENTS, LOADED_COLUMNS, OTHER_COLUMNS
from tablewright.plans.incidents.strikes import clean_strikes, read_strike_files
from tablewright.plans.publications.schema import (
    ARTICLE_AUTHOR,
    ARTICLES,
    RECORD_TAG,
    ROOT_TAG,
)
from tablewright.session import run_concurrently
from tablewright.sources.csv_files import write_csv
from tablewright.sources.database import Database
from tablewright.sources.file_order import sort_for_write
from tablewright.sources.scratch import materialize, scratch_folder
from tablewright.sources.tables import read_table
from tablewright.sources.xml_files import read_xml, write_xml

COLUMNS = ("source", "id", "author_id", "ordinal", "dimension_id", "label")


def _loaded_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    csv_dir = scratch_folder(spark, "strike-csv")
    database = Database.temporary(spark, "incidents")
    write_csv(sort_for_write(strike_records(spark, data_dir), "line_no"), csv_dir)
    records = read_strike_files(spark, csv_dir, header=LOADED_COLUMNS + OTHER_COLUMNS)
    load_strikes(database, records)
    incidents = database.read(INCIDENTS).select("rid", "airport_id", "airline")
    numbered_df = materialize(
        incidents.join(clean_strikes(records).select("rid", "line_no"), "rid")
    )
    select_exprs = (
        "'strikes'",
        "rid",
        "CAST(NULL AS long)",
        "ordinal",
        "airport_id",
        "airline",
    )
    return (
        with_ordinal(numbered_df, "line_no", "ordinal")
        .selectExpr(*select_exprs)
        .toDF(*COLUMNS)
    )

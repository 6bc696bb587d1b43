"""Report file names, paths, partitioning, validation and gap detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_year, whole_quotient
from tablewright.functions.text import is_folder_name, recode
from tablewright.operators.constraints import any_of, first_failure
from tablewright.plans.documents.schema import QUARTERS, REPORT_KEY, REPORT_ROOT

# Fallback partition value for years and quarters in a nonstandard format.
OTHER_PERIODS = "other"

MAX_FILE_NAME_BYTES = 255

# <customer>.<year>.<quarter>.pdf, where only the customer may contain dots.
REPORT_NAME_PATTERN = r"(?s)\A(.*)\.([^.]*)\.([^.]*)\.pdf\z"


def has_valid_key() -> Column:
    """Check that customer, year and quarter are all valid folder names."""
    return ~any_of(~is_folder_name(F.col(key_col)) for key_col in REPORT_KEY)


def rejection_reason(content_col: str = "content") -> Column:
    """Return an upload's rejection reason, or null if it is valid. Empty files are accepted."""
    return first_failure(
        {"bad_key": ~has_valid_key(), "no_content": F.col(content_col).isNull()}
    )


def file_name_rejection_reason() -> Column:
    """Return the reason a report's file name is invalid, or null if it is valid."""
    is_too_long = F.octet_length(file_name()) > MAX_FILE_NAME_BYTES
    return first_failure(
        {"nul_in_name": file_name().contains("\0"), "name_too_long": is_too_long}
    )


def file_name() -> Column:
    """Build the file name ``<customer>.<year>.<quarter>.pdf``."""
    return F.concat_ws(".", *REPORT_KEY, F.lit("pdf"))


def parse_report_key(name: Column) -> list[Column]:
    """Parse customer, year and quarter from a file name, or return empty strings on no match."""
    key_groups = enumerate(REPORT_KEY, 1)
    return [
        F.regexp_extract(name, REPORT_NAME_PATTERN, group).alias(key_col)
        for group, key_col in key_groups
    ]


def folder() -> Column:
    """Build the folder path ``docDB/reports/<year>/<quarter>/<customer>``."""
    return F.concat_ws(
        "/", F.lit(REPORT_ROOT), "report_year", "report_quarter", "customer"
    )


def path() -> Column:
    """Build the report's path from its folder and file name."""
    return F.concat_ws("/", folder(), file_name())


def partition(year: Column, quarter: Column) -> dict[str, Column]:
    """Return a period's partition values, keeping arbitrary text out of partition paths."""
    return {
        "year": F.when(parse_year(year).isNotNull(), year).otherwise(OTHER_PERIODS),
        "quarter": F.when(quarter.isin(*QUARTERS), quarter).otherwise(OTHER_PERIODS),
    }


def build_target_paths(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``file_name`` and ``folder``, both null unless its key is ``usable``."""
    return uploads.withColumn("usable", has_valid_key()).select(
        "upload_id",
        "usable",
        F.when(F.col("usable"), file_name()).alias("file_name"),
        F.when(F.col("usable"), folder()).alias("folder"),
    )


def find_missing_quarters(reports: DataFrame) -> DataFrame:
    """Return the missing quarters between each customer's first and last report.

    The window covers a customer's distinct quarters, so it stays small regardless of upload volume.
    """
    quarter_index = recode(
        F.col("report_quarter"), {name: index for index, name in enumerate(QUARTERS)}
    )
    period = (parse_year(F.col("report_year")) * len(QUARTERS) + quarter_index).alias(
        "period"
    )
    next_period = F.lead("period").over(
        Window.partitionBy("customer").orderBy("period")
    )
    missing_periods = F.explode(
        F.sequence(F.col("period") + 1, F.col("following") - 1)
    ).alias("period")
    return (
        reports.select("customer", period)
        .dropna()
        .distinct()
        .withColumn("following", next_period)
        .filter("following > period + 1")
        .select("customer", missing_periods)
        .select(
            "customer",
            whole_quotient(F.col("period"), len(QUARTERS)).alias("year"),
            (F.col("period") % len(QUARTERS) + 1).alias("quarter"),
        )
    )

"""Read, validate and deduplicate the strike export to produce incident records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.dates import parse_month_first_date
from tablewright.functions.numbers import parse_integer
from tablewright.functions.text import blank_if_null, match_key, recode, parse_yes_no
from tablewright.operators.constraints import any_of, first_failure
from tablewright.operators.mutations import conform_to_schema
from tablewright.operators.ranking import keep_first
from tablewright.operators.sieve import fetch_rows_by_id, keep_first_in_place
from tablewright.plans.incidents import schema
from tablewright.sources.csv_files import MISSING_TOKEN, read_csv, read_unnumbered_csv
from tablewright.sources.csv_splits import CsvFormat
from tablewright.sources.file_order import Paths
from tablewright.sources.scratch import HIGH_COMPRESSION_CODEC, materialize


def read_strike_files(
    spark: SparkSession,
    path: Paths,
    numbered: bool = False,
    header: Sequence[str] = (),
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Parse the CSV export once and materialize it in columnar format for downstream steps.

    Numbered files must match the export schema exactly, with ``line_no`` first. Other files need
    only the columns used by the load, in any order, and their rows are numbered by file name and
    position. Their ``header`` is read from the files unless provided.
    """
    if numbered:
        return materialize(read_csv(spark, path, schema.EXPORT_SCHEMA, csv_format))
    raw_df = read_unnumbered_csv(
        spark, path, "line_no", schema.LOADED_COLUMNS, header, csv_format
    )
    optional_columns = [
        column for column in schema.OTHER_COLUMNS if column in raw_df.columns
    ]
    projected_df = raw_df.select("line_no", *schema.LOADED_COLUMNS, *optional_columns)
    return conform_to_schema(projected_df, StructType.fromDDL(schema.EXPORT_SCHEMA))


def rejection_reason() -> Column:
    """Return the name of the first failed row-level validation rule, or null for a valid row."""
    return first_failure(
        {
            "bad_rid": parse_integer(F.col("rid")).isNull(),
            "bad_flag": ~blank_if_null("pilot_warned_flag").isin(*schema.WARNING_FLAGS),
            "bad_sky": ~blank_if_null("sky_conditions").isin(*schema.SKY_CONDITIONS),
            "missing_value": any_of(
                F.col(column) == MISSING_TOKEN for column in schema.LOADED_COLUMNS
            ),
            "too_long": any_of(
                F.length(column) > schema.MAX_TEXT_LENGTH
                for column in schema.LENGTH_LIMITED_COLUMNS
            ),
        }
    )


def is_military(collation: str | None = None) -> Column:
    """Check whether the airline is military, using ``collation`` if given or else ignoring case."""
    return match_key("airline", collation) == schema.MILITARY


def clean_strikes(records: DataFrame, deduplicate: Callable = keep_first) -> DataFrame:
    """Parse and recode the first valid row per incident ID, including military flights."""
    rid = parse_integer(F.col("rid"))
    valid_df = records.filter(rejection_reason().isNull()).withColumn("rid", rid)
    phase = recode(F.col("flight_phase"), schema.FLIGHT_PHASES, schema.UNKNOWN_PHASE)
    text_columns = ("airport", "origin", "airline", "aircraft")
    return deduplicate(valid_df, ["rid"], ["line_no"]).select(
        "line_no",
        "rid",
        parse_month_first_date(F.col("flight_date")).alias("incident_date"),
        *(blank_if_null(column).alias(column) for column in text_columns),
        phase.alias("flight_phase"),
        blank_if_null("altitude_ft").alias("altitude"),
        "sky_conditions",
        recode(F.col("sky_conditions"), schema.SKY_CONDITIONS).alias("condition_id"),
        parse_yes_no(F.col("pilot_warned_flag")).alias("warning"),
        "speed_kt",
        "wildlife_size",
        "damage",
    )


def materialize_clean_strikes(records: DataFrame) -> DataFrame:
    """Apply ``clean_strikes`` to stored records and materialize the columns needed for loading."""
    cleaned_df = clean_strikes(records, keep_first_in_place)
    return materialize(
        cleaned_df.drop(*schema.OTHER_COLUMNS), codec=HIGH_COMPRESSION_CODEC
    )


def civil_incidents(records: DataFrame) -> DataFrame:
    """Return the non-military incidents to load, with airport names not yet resolved to IDs."""
    return clean_strikes(records).filter(~is_military())


def rejected_strikes(records: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the full source rows missing from ``accepted_df``, with a rejection ``reason``."""
    validated_df = records.withColumn("reason", rejection_reason())
    valid_ids = validated_df.filter("reason IS NULL").select("line_no")
    duplicates_df = fetch_rows_by_id(
        records, valid_ids.join(accepted_df, "line_no", "left_anti"), "line_no"
    )
    invalid_df = validated_df.filter("reason IS NOT NULL")
    return invalid_df.unionByName(
        duplicates_df.withColumn("reason", F.lit("repeated_rid"))
    )

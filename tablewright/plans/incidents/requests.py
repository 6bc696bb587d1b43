"""Validate requests to add individual incidents, and convert the valid ones to incident rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import date_from_parts
from tablewright.functions.text import match_key, recode, parse_yes_no
from tablewright.operators.constraints import any_null, any_of, first_failure
from tablewright.plans.incidents import schema

EARLIEST_YEAR = 1900
DATE_PARTS = ("flight_year", "flight_month", "flight_day")
TEXT_ARGUMENTS = (*schema.REQUIRED_ARGUMENTS, "flight_phase", "pilot_warned_flag")


def flight_date() -> Column:
    """Build the flight date from its parts; null if a part is missing or the date is invalid."""
    return date_from_parts(*map(F.col, DATE_PARTS))


def rejection_reason(collation: str | None = None) -> Column:
    """Return the message of the first validation rule that a request fails, or null if valid.

    Nulls pass the value checks; a later rule rejects them in required fields.
    """

    def is_not_in(column: str, allowed) -> Column:
        codes = (match_key(F.lit(code), collation) for code in allowed)
        return ~match_key(column, collation).isin(*codes)

    latest_year = F.year("requested_at")
    return first_failure(
        {
            "Invalid flight_year_value value": ~F.col("flight_year").between(
                EARLIEST_YEAR, latest_year
            ),
            "Invalid flight_month_value value": ~F.col("flight_month").between(1, 12),
            "Invalid flight_day_value value": ~F.col("flight_day").between(1, 31),
            "Invalid pilot_warned_flag value": is_not_in(
                "pilot_warned_flag", schema.WARNING_FLAGS
            ),
            "Invalid sky_conditions value": is_not_in(
                "sky_conditions", schema.SKY_CONDITIONS
            ),
            "Impossible date": ~any_null(DATE_PARTS) & flight_date().isNull(),
            "Missing value": any_null(schema.REQUIRED_ARGUMENTS),
            "Value too long": any_of(
                F.length(c) > schema.MAX_TEXT_LENGTH for c in TEXT_ARGUMENTS
            ),
        }
    )


def validate_requests(requests: DataFrame, collation: str | None = None) -> DataFrame:
    """Deduplicate requests by ``seq`` and add a rejection ``reason``, which is null if valid."""
    return requests.dropDuplicates(["seq"]).withColumn(
        "reason", rejection_reason(collation)
    )


def convert_requests_to_incidents(
    accepted: DataFrame, collation: str | None = None
) -> DataFrame:
    """Parse and recode accepted requests. Unlike in the export, codes are case-insensitive."""
    match_opts = {"ignore_case": True, "collation": collation}
    phase = recode(
        F.col("flight_phase"), schema.FLIGHT_PHASES, schema.UNKNOWN_PHASE, **match_opts
    )
    condition_id = recode(F.col("sky_conditions"), schema.SKY_CONDITIONS, **match_opts)
    return accepted.select(
        F.col("seq").alias("request_seq"),
        flight_date().alias("incident_date"),
        "airport",
        "origin",
        "airline",
        "aircraft",
        phase.alias("flight_phase"),
        F.col("altitude_ft").alias("altitude"),
        condition_id.alias("condition_id"),
        parse_yes_no(F.col("pilot_warned_flag"), default=False, **match_opts).alias(
            "warning"
        ),
    )

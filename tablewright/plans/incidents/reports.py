"""Reporting queries over incidents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import parse_measurement, remove_commas
from tablewright.functions.text import match_key
from tablewright.operators.joins import lookup
from tablewright.operators.ranking import (
    filter_above_average,
    top_k_rows,
    filter_max_rows,
)
from tablewright.sources.scratch import materialize


def _count_by(incidents: DataFrame, *group_cols) -> DataFrame:
    return incidents.groupBy(*group_cols).agg(F.count("*").alias("num_incidents"))


def get_top_airlines(
    incidents: DataFrame, k: int = 10, collation: str | None = None
) -> DataFrame:
    """Return the top ``k`` airlines by incident count.

    Matching spellings are grouped and reported under the one that sorts first.
    """
    airline_counts = (
        _count_by(incidents, "airline")
        .groupBy(match_key("airline", collation))
        .agg(
            F.min("airline").alias("airline"),
            F.sum("num_incidents").alias("num_incidents"),
        )
        .select("airline", "num_incidents")
    )
    return top_k_rows(airline_counts, [F.desc("num_incidents"), "airline"], k)


def busy_phases(incidents: DataFrame) -> DataFrame:
    """Return the flight phases with an above-average incident count."""
    return filter_above_average(_count_by(incidents, "flight_phase"), "num_incidents")


def peak_month(incidents: DataFrame) -> DataFrame:
    """Return the calendar month with the most incidents across all years, including ties.

    Undated incidents are grouped under a null month, which can also be the peak.
    """
    month = F.month("incident_date").cast("long").alias("month")
    return filter_max_rows(_count_by(incidents, month), "num_incidents")


def yearly_counts(
    incidents: DataFrame, first_year: int = 2005, last_year: int = 2011
) -> DataFrame:
    """Count incidents per year, sorted by year. Filters on a date range for Parquet pushdown."""
    in_range = F.col("incident_date").between(
        date(first_year, 1, 1), date(last_year, 12, 31)
    )
    year = F.year("incident_date").cast("long").alias("year")
    return _count_by(incidents.filter(in_range), year).orderBy("year")


def count_by_month_and_phase(incidents: DataFrame) -> DataFrame:
    """Count incidents by year, month and flight phase; undated ones have a null year and month."""
    year = F.year("incident_date").cast("long").alias("year")
    month = F.month("incident_date").cast("long").alias("month")
    return _count_by(incidents, year, month, "flight_phase")


def build_incident_cube(incidents: DataFrame) -> DataFrame:
    """Build a cube of incident and warning counts by state, year, flight phase and sky condition.

    ``rolled_up`` is the grouping id: one bit per rolled-up dimension, with state as the highest
    bit. Counts are pre-aggregated at the finest grain, so the cube's 16x row expansion applies to
    the aggregates rather than to every incident.
    """
    base_counts = incidents.groupBy(
        F.lower("origin").alias("state"),
        F.year("incident_date").cast("long").alias("year"),
        "flight_phase",
        "sky_conditions",
    ).agg(F.count("*").alias("incidents"), F.count_if("warning").alias("warned"))
    dimensions = ["state", "year", "flight_phase", "sky_conditions"]
    return (
        base_counts.cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("incidents").alias("num_incidents"),
            F.sum("warned").alias("num_warned"),
        )
        .select("rolled_up", *dimensions, "num_incidents", "num_warned")
    )


def second_reports(incidents: DataFrame) -> DataFrame:
    """Find dated incidents that duplicate an incident with a lower id.

    Duplicates match on date, airport, state, airline, aircraft, flight phase and altitude.
    """
    normalized = materialize(
        incidents.filter(F.col("incident_date").isNotNull()).select(
            "rid",
            "incident_date",
            "flight_phase",
            remove_commas(F.col("altitude")).alias("altitude"),
            *(
                F.lower(name).alias(name)
                for name in ("airport", "origin", "airline", "aircraft")
            ),
        )
    )
    key_cols = normalized.drop("rid").columns
    duplicate_groups = (
        normalized.groupBy(*key_cols)
        .agg(F.min("rid").alias("first_rid"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    joined = lookup(normalized, duplicate_groups, key_cols)
    return joined.filter("rid > first_rid").select("rid", "first_rid", "group_size")


def compute_altitude_quantiles(
    incidents: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of the parseable altitudes per flight phase.

    The relative rank error is at most ``1 / accuracy``.
    """
    altitudes = incidents.select(
        "flight_phase", parse_measurement(F.col("altitude")).alias("feet")
    )
    quantiles = F.percentile_approx(
        "feet", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        altitudes.dropna()
        .groupBy("flight_phase")
        .agg(F.count("*").alias("num_values"), quantiles.alias("altitude"))
        .withColumn("percent", F.lit(list(percentiles)).cast("array<long>"))
        .select(
            "flight_phase", "num_values", F.inline(F.arrays_zip("percent", "altitude"))
        )
        .select("flight_phase", "percent", "num_values", "altitude")
    )

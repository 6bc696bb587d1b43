"""Ad-hoc queries for inspecting the export and the requests before or after a load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_month_first_date, utc_time
from tablewright.functions.numbers import parse_integer, parse_measurement
from tablewright.functions.text import first_token, recode, parse_yes_no
from tablewright.operators.ordering import with_ordinal
from tablewright.operators.ranking import (
    filter_above_average,
    keep_first,
    filter_max_rows,
)
from tablewright.plans.incidents import jobs, reports, schema
from tablewright.plans.incidents.airports import with_airport_id
from tablewright.plans.incidents.queries import (
    create_temp_airport_database,
    get_civil_incidents,
    incident_requests,
    strike_records,
)
from tablewright.plans.incidents.requests import flight_date, validate_requests
from tablewright.sources.csv_files import cell_text


def labelled_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the export with display names."""
    labels = {"line_no": "Line No", "airport": "Airport", "flight_date": "Flight Date"}
    return strike_records(spark, data_dir).select(*labels).withColumnsRenamed(labels)


def renumbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each export row a consecutive ``position``, ordered by line number."""
    return with_ordinal(
        strike_records(spark, data_dir).select("line_no"), "line_no", "position"
    )


def rows_with_integer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number and parsed id of each row whose incident id is an integer."""
    rid = parse_integer(F.col("rid")).alias("rid")
    return (
        strike_records(spark, data_dir).select("line_no", rid).filter("rid IS NOT NULL")
    )


def rows_with_known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose sky condition and warning flag are both valid codes."""
    return (
        strike_records(spark, data_dir)
        .filter(F.col("sky_conditions").isin(*schema.SKY_CONDITIONS))
        .filter(F.col("pilot_warned_flag").isin(*schema.WARNING_FLAGS))
        .select("line_no", "sky_conditions", "pilot_warned_flag")
    )


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no nulls in the loaded columns. Blank strings do not count as null."""
    columns = (cell_text(F.col(name)).alias(name) for name in schema.LOADED_COLUMNS)
    return strike_records(spark, data_dir).select("line_no", *columns).dropna()


def days_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export rows per raw date string, ignoring the time part."""
    by_day = strike_records(spark, data_dir).groupBy(
        first_token("flight_date").alias("day_text")
    )
    return by_day.agg(F.count("*").alias("num_rows"))


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw date string and the date that the load parses from it."""
    parsed = parse_month_first_date(F.col("flight_date")).alias("incident_date")
    return strike_records(spark, data_dir).select("line_no", "flight_date", parsed)


def parsed_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's altitude, speed and damage label as numbers; null where unparseable."""
    return strike_records(spark, data_dir).select(
        "line_no",
        parse_measurement(F.col("altitude_ft")).alias("feet"),
        parse_measurement(F.col("speed_kt")).alias("knots"),
        parse_yes_no(F.col("damage")).cast("long").alias("damaged"),
    )


def parsed_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's pilot warning flag as a boolean; null unless it is exactly Y or N."""
    warning = parse_yes_no(F.col("pilot_warned_flag")).alias("warning")
    return strike_records(spark, data_dir).select("line_no", warning)


def phase_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported flight phase with its row count and the stored phase it maps to."""
    stored_phase = recode(
        F.col("flight_phase"), schema.FLIGHT_PHASES, schema.UNKNOWN_PHASE
    )
    by_phase = strike_records(spark, data_dir).groupBy("flight_phase")
    return by_phase.agg(F.count("*").alias("num_rows")).withColumn(
        "stored_phase", stored_phase
    )


def rows_per_sky_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sky conditions lookup table with the number of export rows per condition."""
    by_sky = strike_records(spark, data_dir).groupBy(
        F.col("sky_conditions").alias("condition_name")
    )
    counts = by_sky.agg(F.count("*").alias("num_rows"))
    return jobs.sky_conditions(spark).join(counts, "condition_name", "left").fillna(0)


def first_row_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first export row for each distinct spelling of an airline."""
    records = strike_records(spark, data_dir).select(
        "airline", "line_no", "rid", "flight_date"
    )
    return keep_first(records, ["airline"], ["line_no"])


def incidents_in_years(
    spark: SparkSession, data_dir: str, first_year: int = 2005, last_year: int = 2011
) -> DataFrame:
    """Return the incidents in the inclusive year range, as counted by the yearly report."""
    incidents = get_civil_incidents(spark, data_dir).select("rid", "incident_date")
    return incidents.filter(F.year("incident_date").between(first_year, last_year))


def incidents_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, month and flight phase."""
    return reports.count_by_month_and_phase(get_civil_incidents(spark, data_dir))


def busy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states with an above-average incident count."""
    by_state = get_civil_incidents(spark, data_dir).groupBy(
        F.lower("origin").alias("state")
    )
    return filter_above_average(
        by_state.agg(F.count("*").alias("num_incidents")), "num_incidents"
    )


def highest_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows tied for the maximum altitude."""
    return filter_max_rows(
        parsed_measurements(spark, data_dir).select("line_no", "feet"), "feet"
    )


def requests_per_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by the first rule they fail. Accepted requests have a null reason."""
    by_reason = validate_requests(incident_requests(spark, data_dir)).groupBy("reason")
    return by_reason.agg(F.count("*").alias("num_requests"))


def requested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's date from its year, month and day; null if incomplete or invalid."""
    dates = incident_requests(spark, data_dir).select(
        "seq", flight_date().alias("incident_date")
    )
    return dates.distinct()


def requests_for_past_days(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the requests with a flight date on or before ``as_of``, which defaults to now."""
    cutoff_date = F.to_date(utc_time(as_of))
    return requested_dates(spark, data_dir).filter(
        F.col("incident_date") <= cutoff_date
    )


def airport_of_each_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each accepted request to the id of an existing or newly created airport."""
    database = create_temp_airport_database(spark, data_dir)
    accepted = validate_requests(incident_requests(spark, data_dir)).filter(
        "reason IS NULL"
    )
    with database.transaction() as transaction:
        jobs.append_airports(transaction, accepted, "seq")
    return with_airport_id(accepted, database.read(schema.AIRPORTS)).select(
        "seq", "airport_id"
    )


def airport_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the airport references in the export and the requests, tagged by ``source``."""
    records = strike_records(spark, data_dir).withColumn("source", F.lit("export"))
    requests = incident_requests(spark, data_dir).withColumn("source", F.lit("request"))
    columns = ("source", "airport", "origin")
    return records.select(*columns).unionByName(requests.select(*columns))

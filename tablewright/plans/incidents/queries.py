"""Entry points over the tables ``strike_records`` and ``incident_requests`` in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.incidents import airports, jobs, models, reports, schema, strikes
from tablewright.plans.incidents.requests import validate_requests
from tablewright.plans.incidents.schema import AIRPORTS, INCIDENTS
from tablewright.sources.csv_files import cell_text, read_csv, write_csv
from tablewright.sources.database import Database
from tablewright.sources.scratch import scratch_folder
from tablewright.sources.tables import read_table, repartition_if_needed


def strike_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export, with its columns in file order."""
    records = read_table(spark, data_dir, "strike_records")
    return records.select("line_no", *schema.LOADED_COLUMNS, *schema.OTHER_COLUMNS)


def incident_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated requests, including duplicate deliveries."""
    return read_table(spark, data_dir, "incident_requests")


def get_civil_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-military incidents that a load would store, without writing them."""
    return strikes.civil_incidents(strike_records(spark, data_dir))


def create_temp_incident_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a temporary incident database and load the export into it."""
    database = Database.temporary(spark, "incidents")
    jobs.load_working_copy(database, strike_records(spark, data_dir))
    return database


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    csv_dir = scratch_folder(spark, "strike-csv")
    write_csv(
        repartition_if_needed(strike_records(spark, data_dir), "line_no"), csv_dir
    )
    return csv_dir


def create_temp_airport_database(spark: SparkSession, data_dir: str) -> Database:
    """Create a temporary database containing only the airports from the export."""
    database = Database.temporary(spark, "airports")
    with database.transaction() as transaction:
        valid = strikes.clean_strikes(strike_records(spark, data_dir))
        jobs.append_airports(transaction, valid, "line_no")
    return database


def incident_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV files, and return the row count of each output table."""
    return jobs.run_incident_database(
        spark,
        strike_files=_export_csv(spark, data_dir),
        requests=f"{data_dir}/incident_requests.parquet",
        output=scratch_folder(spark, "incidents"),
        numbered=True,
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the records through CSV, reading blank values as '' and missing ones as null."""
    records = read_csv(spark, _export_csv(spark, data_dir), schema.EXPORT_SCHEMA)
    columns = (*schema.LOADED_COLUMNS, "remarks")
    return records.select(
        "line_no", *(cell_text(F.col(name)).alias(name) for name in columns)
    )


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export from CSV files, and return the stored incident table."""
    database = Database.temporary(spark, "incidents")
    records = strikes.read_strike_files(
        spark, _export_csv(spark, data_dir), numbered=True
    )
    jobs.load_strikes(database, records)
    return database.read(INCIDENTS).drop("request_seq")


def reject_strike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid export rows, and return them with their rejection reasons."""
    records = strike_records(spark, data_dir)
    rejected = strikes.rejected_strikes(records, strikes.clean_strikes(records))
    quarantined = Database.temporary(spark, "incidents").store(
        schema.STRIKE_REJECTS, rejected
    )
    return quarantined.select("line_no", "rid", "reason")


def load_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the airport dimension, with ids assigned in order of first occurrence."""
    return create_temp_airport_database(spark, data_dir).read(AIRPORTS)


def validate_incident_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the requests into accepted and rejected, and return the outcome of each."""
    database = Database.temporary(spark, "requests")
    jobs.split_requests(database, incident_requests(spark, data_dir))
    outcomes = database.read(schema.REQUEST_REJECTS).unionByName(
        database.read(schema.ACCEPTED_REQUESTS), allowMissingColumns=True
    )
    return outcomes.select("seq", F.col("reason").isNull().alias("accepted"), "reason")


def add_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the requested incidents to a loaded database, and return the added rows."""
    database = create_temp_incident_database(spark, data_dir)
    jobs.add_requested_incidents(database, incident_requests(spark, data_dir))
    added = database.read(INCIDENTS).filter("request_seq IS NOT NULL")
    return added.select(F.col("request_seq").alias("seq"), "*").drop("request_seq")


def upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert airports from accepted requests into the dimension, and count requests per airport."""
    database = create_temp_airport_database(spark, data_dir)
    accepted = validate_requests(incident_requests(spark, data_dir)).filter(
        "reason IS NULL"
    )
    with database.transaction() as transaction:
        max_existing_id = transaction.greatest_key(AIRPORTS)
        jobs.append_airports(transaction, accepted, "seq")
    airport_dim = database.read(AIRPORTS)
    by_spelling = accepted.groupBy("airport", "origin").count()
    counts = airports.with_airport_id(by_spelling, airport_dim).groupBy("airport_id")
    counts = counts.agg(F.sum("count").alias("num_requests"))
    return airport_dim.join(counts, "airport_id", "left").select(
        "airport_id",
        "airport_name",
        "state",
        (F.col("airport_id") > max_existing_id).alias("is_new"),
        F.coalesce("num_requests", F.lit(0)).alias("num_requests"),
    )


def purge_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge military flights from a stored table, and count rows per airline before and after."""
    database = Database.temporary(spark, "incidents")
    jobs.load_working_copy(database, strike_records(spark, data_dir), purge=False)
    before = (
        database.read(INCIDENTS)
        .groupBy("airline")
        .agg(F.count("*").alias("rows_before"))
    )
    jobs.purge_military(database)
    after = (
        database.read(INCIDENTS)
        .groupBy("airline")
        .agg(F.count("*").alias("rows_after"))
    )
    return before.join(after, "airline", "left").fillna(0, ["rows_after"])


def preview_rows(spark: SparkSession, data_dir: str, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows to preview an export too large to display."""
    columns = ("line_no", "rid", "airport", "flight_date", "airline")
    return strike_records(spark, data_dir).select(*columns).limit(num_rows)


def incident_top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airlines with the most incidents."""
    return reports.get_top_airlines(get_civil_incidents(spark, data_dir))


def incident_busy_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight phases with an above-average incident count."""
    return reports.busy_phases(get_civil_incidents(spark, data_dir))


def incident_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month with the most incidents, including ties."""
    return reports.peak_month(get_civil_incidents(spark, data_dir))


def incident_yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year from 2005 to 2011."""
    return reports.yearly_counts(get_civil_incidents(spark, data_dir))


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of incident and pilot warning counts by state, year, phase and sky condition."""
    return reports.build_incident_cube(get_civil_incidents(spark, data_dir))


def duplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that are likely duplicate reports of the same strike."""
    return reports.second_reports(get_civil_incidents(spark, data_dir))


def airport_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored airports that are likely spelling variants of the same airport."""
    return airports.find_name_variants(
        repartition_if_needed(load_airports(spark, data_dir), "airport_id")
    )


def approx_altitude_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of strike altitude per flight phase."""
    return reports.compute_altitude_quantiles(get_civil_incidents(spark, data_dir))


def predict_flight_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the phase of recent, undated and unknown-phase incidents from altitude and speed."""
    return models.predict_phase(get_civil_incidents(spark, data_dir))


def predict_strike_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the damage probability of recent, undated and unlabelled incidents."""
    return models.predict_damage(get_civil_incidents(spark, data_dir))


def forecast_monthly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly incidents for 2022, alongside the actual counts."""
    return models.forecast_monthly_counts(get_civil_incidents(spark, data_dir))

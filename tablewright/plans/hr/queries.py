"""Query entry points for ``workers``, ``worker_titles`` and ``worker_bonuses`` in ``data_dir``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import utc_time
from tablewright.plans.hr import jobs, reports
from tablewright.sources.database import Database
from tablewright.sources.tables import read_table

AGE_REFERENCE_DATE = datetime(2025, 1, 1)


def workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``workers`` table (one row per worker)."""
    return read_table(spark, data_dir, "workers")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``worker_titles`` table (one row per title assignment)."""
    return read_table(spark, data_dir, "worker_titles")


def bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``worker_bonuses`` table (one row per bonus payment)."""
    return read_table(spark, data_dir, "worker_bonuses")


def high_earners(
    spark: SparkSession, data_dir: str, department: str = "HR", threshold: int = 250_000
) -> DataFrame:
    """Count workers in ``department`` whose salary exceeds ``threshold``."""
    return reports.count_high_earners(workers(spark, data_dir), department, threshold)


def below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workers paid below the mean salary, with their titles."""
    return reports.get_workers_paid_below_average(
        workers(spark, data_dir), titles(spark, data_dir)
    )


def department_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary and headcount per department."""
    return reports.department_salaries(workers(spark, data_dir))


def monthly_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly compensation, including bonuses, for each worker with a title."""
    tables = (read(spark, data_dir) for read in (workers, titles, bonuses))
    return reports.compute_monthly_compensation(*tables)


def no_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs and uppercased names of workers with no bonus or a null bonus amount."""
    return reports.get_workers_without_bonus(
        workers(spark, data_dir), bonuses(spark, data_dir)
    )


def managers(spark: SparkSession, data_dir: str, keyword: str = "Manager") -> DataFrame:
    """Return workers whose title contains ``keyword`` (case-insensitive)."""
    return reports.find_workers_by_title(
        workers(spark, data_dir), titles(spark, data_dir), keyword
    )


def average_age(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AGE_REFERENCE_DATE
) -> DataFrame:
    """Return the mean of workers' whole-year ages at ``as_of`` (the current time if None)."""
    return reports.average_age(workers(spark, data_dir), utc_time(as_of))


def guarded_delete(
    spark: SparkSession, data_dir: str, department: str = "Admin"
) -> DataFrame:
    """Delete a department's workers from a stored copy, except those with a title or bonus."""
    database = Database.temporary(spark, "hr")
    database.store(jobs.WORKERS, workers(spark, data_dir))
    child_tables = titles(spark, data_dir), bonuses(spark, data_dir)
    return jobs.delete_workers(
        database, F.col("department") == department, *child_tables
    )

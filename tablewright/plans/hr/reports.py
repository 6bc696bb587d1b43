"""Compensation reports. Reports that join titles list a worker once per title held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.dates import age_in_years
from tablewright.functions.numbers import whole_quotient
from tablewright.functions.text import contains_ignoring_case, full_name
from tablewright.operators.ranking import filter_below_average

BONUS_VIEW = "worker_bonus_totals"


def rename_worker_key(df: DataFrame) -> DataFrame:
    """Rename the foreign key ``worker_ref_id`` to ``worker_id`` to match the workers table."""
    return df.withColumnRenamed("worker_ref_id", "worker_id")


def _worker_full_name() -> Column:
    return full_name("first_name", "last_name")


def count_high_earners(
    workers: DataFrame, department: str, threshold: int
) -> DataFrame:
    """Count workers in ``department`` whose salary is strictly greater than ``threshold``."""
    high_earners = workers.filter(
        (F.col("department") == department) & (F.col("salary") > threshold)
    )
    return high_earners.agg(F.count_distinct("worker_id").alias("no_of_workers"))


def get_workers_paid_below_average(workers: DataFrame, titles: DataFrame) -> DataFrame:
    """Return title holders paid below the mean salary. The mean includes workers with no title."""
    return (
        filter_below_average(workers, "salary")
        .join(rename_worker_key(titles), "worker_id")
        .select(
            "worker_id", "last_name", F.col("worker_title").alias("title"), "department"
        )
    )


def department_salaries(workers: DataFrame) -> DataFrame:
    """Return the mean salary and headcount per department."""
    by_department = workers.groupBy("department")
    return by_department.agg(
        F.avg("salary").alias("avg_sal"), F.count("*").alias("num")
    )


def create_bonus_view(bonuses: DataFrame) -> DataFrame:
    """Create and return the ``worker_bonus_totals`` temp view of each worker's ``bonus_total``."""
    total = F.sum("bonus_amount").alias("bonus_total")
    rename_worker_key(bonuses).groupBy("worker_id").agg(total).createOrReplaceTempView(
        BONUS_VIEW
    )
    return bonuses.sparkSession.table(BONUS_VIEW)


def compute_monthly_compensation(
    workers: DataFrame, titles: DataFrame, bonuses: DataFrame
) -> DataFrame:
    """Compute monthly compensation, (salary + total bonuses) / 12, as an integer.

    Bonuses are aggregated before the join to avoid double counting for workers with multiple
    titles. The result is truncated for integral types and rounded to the nearest integer otherwise.
    """
    compensation = workers.join(
        create_bonus_view(bonuses), "worker_id", "left"
    ).withColumn("yearly", F.col("salary") + F.coalesce("bonus_total", F.lit(0)))
    if isinstance(compensation.schema["yearly"].dataType, IntegralType):
        monthly_comp = whole_quotient(F.col("yearly"), 12)
    else:
        monthly_comp = F.round(F.col("yearly") / 12).cast("long")
    return compensation.join(rename_worker_key(titles), "worker_id").select(
        "worker_id",
        _worker_full_name().alias("name"),
        F.col("worker_title").alias("title"),
        monthly_comp.alias("monthly_comp"),
    )


def get_workers_without_bonus(workers: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Return IDs and uppercased names, once per worker with no bonus and once per null bonus."""
    bonuses = rename_worker_key(bonuses)
    without_bonus = workers.join(
        bonuses.select("worker_id").distinct(), "worker_id", "left_anti"
    )
    with_null_bonus = workers.join(
        bonuses.filter("bonus_amount IS NULL").select("worker_id"), "worker_id"
    )
    return without_bonus.unionByName(with_null_bonus).select(
        "worker_id", F.upper(_worker_full_name()).alias("full_name")
    )


def find_workers_by_title(
    workers: DataFrame, titles: DataFrame, keyword: str
) -> DataFrame:
    """Return workers whose title contains ``keyword`` (case-insensitive)."""
    matching_titles = rename_worker_key(titles).filter(
        contains_ignoring_case("worker_title", keyword)
    )
    return workers.join(matching_titles, "worker_id").select(
        "worker_id", _worker_full_name().alias("full_name")
    )


def average_age(workers: DataFrame, as_of: Column) -> DataFrame:
    """Return the mean worker age at ``as_of``, truncating each age to whole years first."""
    return workers.agg(
        F.avg(age_in_years(F.col("birth_date"), as_of)).alias("average_age")
    )

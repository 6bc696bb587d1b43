"""Ad hoc workforce queries and dry runs of routine changes on a temporary copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import age_in_years, utc_time
from tablewright.functions.numbers import whole_quotient
from tablewright.functions.text import full_name
from tablewright.operators.constraints import any_null, key_counts
from tablewright.operators.mutations import delete_where, update_where
from tablewright.operators.ranking import filter_above_average, top_k_rows
from tablewright.operators.skew import salted_join
from tablewright.plans.hr.queries import AGE_REFERENCE_DATE, bonuses, titles, workers
from tablewright.plans.hr.reports import rename_worker_key, create_bonus_view
from tablewright.sources import jdbc, jdbc_tables
from tablewright.sources.database import Database, Table
from tablewright.sources.scratch import materialize

PAYMENTS = Table("payments", "worker_id bigint, kind string not null, amount bigint")
TITLES = Table("worker_titles")


def payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worker count, mean salary and maximum salary."""
    return workers(spark, data_dir).agg(
        F.count("*").alias("num_workers"),
        F.avg("salary").alias("mean_salary"),
        F.max("salary").alias("top_salary"),
    )


def salary_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all workers sorted by department, then by salary descending."""
    salaries = workers(spark, data_dir).select("department", "salary", "worker_id")
    return salaries.orderBy("department", F.desc("salary"), "worker_id")


def best_paid(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` workers by salary, breaking ties by lowest worker ID."""
    salaries = workers(spark, data_dir).select("worker_id", "salary")
    return top_k_rows(salaries, [F.desc("salary"), "worker_id"], k)


def paid_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workers whose salary is above the overall mean."""
    return filter_above_average(
        workers(spark, data_dir).select("worker_id", "salary"), "salary"
    )


def salaries_to_query(
    spark: SparkSession, data_dir: str, max_salary: int = 250_000
) -> DataFrame:
    """Return salary outliers for review: below 1, or above ``max_salary`` outside HR."""
    salary = F.col("salary")
    is_outlier = (salary < 1) | ((salary > max_salary) & (F.col("department") != "HR"))
    return (
        workers(spark, data_dir)
        .filter(is_outlier)
        .select("worker_id", "department", "salary")
    )


def incomplete_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workers with a null salary, department or birth date."""
    required_cols = ("salary", "department", "birth_date")
    return (
        workers(spark, data_dir)
        .filter(any_null(required_cols))
        .select("worker_id", *required_cols)
    )


def worker_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's full name, or null if the first or last name is null."""
    name = full_name("first_name", "last_name").alias("full_name")
    return workers(spark, data_dir).select("worker_id", name)


def worker_ages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AGE_REFERENCE_DATE
) -> DataFrame:
    """Return each worker's age in whole years at ``as_of`` (the current time if None)."""
    age = age_in_years(F.col("birth_date"), utc_time(as_of)).alias("age")
    return workers(spark, data_dir).select("worker_id", age)


def department_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct spellings of each trimmed, uppercased department name."""
    by_department = workers(spark, data_dir).groupBy(
        F.upper(F.trim("department")).alias("name")
    )
    return by_department.agg(F.count_distinct("department").alias("num_spellings"))


def workers_and_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join workers to their titles. Workers with no title appear once, with a null title."""
    workers_df = workers(spark, data_dir).select("worker_id", "department")
    titles_df = rename_worker_key(titles(spark, data_dir)).select(
        "worker_id", "worker_title"
    )
    return salted_join(workers_df, titles_df, ["worker_id"])


def titles_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct workers and distinct titles per department."""
    return (
        workers_and_titles(spark, data_dir)
        .groupBy("department")
        .agg(
            F.count_distinct("worker_id").alias("num_workers"),
            F.count_distinct("worker_title").alias("num_titles"),
        )
    )


def bonus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the view of bonus totals per worker and return its rows."""
    return create_bonus_view(bonuses(spark, data_dir))


def yearly_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's salary plus bonuses, treating nulls as zero."""
    compensation = workers(spark, data_dir).join(
        bonus_totals(spark, data_dir), "worker_id", "left"
    )
    total = F.coalesce("salary", F.lit(0)) + F.coalesce("bonus_total", F.lit(0))
    return compensation.select("worker_id", total.alias("yearly_pay"))


def typical_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's mean bonus truncated to an integer, or null if all amounts are null."""
    mean_bonus = whole_quotient(F.sum("bonus_amount"), F.count("bonus_amount")).alias(
        "mean_bonus"
    )
    return (
        rename_worker_key(bonuses(spark, data_dir)).groupBy("worker_id").agg(mean_bonus)
    )


def salaries_after_raise(
    spark: SparkSession, data_dir: str, department: str = "HR", amount: int = 1000
) -> DataFrame:
    """Preview all salaries after applying a raise to one department."""
    salaries = workers(spark, data_dir).select("worker_id", "department", "salary")
    assignments = {"salary": F.col("salary") + amount}
    return update_where(salaries, F.col("department") == department, assignments).table


def bonuses_without_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bonus table without negative amounts. Rows with null amounts are kept."""
    return delete_where(bonuses(spark, data_dir), F.col("bonus_amount") < 0).table


def payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append salaries and then bonuses to the payments table and return it."""
    sources = {
        "salary": workers(spark, data_dir),
        "bonus_amount": bonuses(spark, data_dir),
    }
    database = Database.temporary(spark, "hr")
    for kind, source_df in sources.items():
        payments = rename_worker_key(source_df).withColumns(
            {"amount": F.col(kind), "kind": F.lit(kind)}
        )
        with database.transaction() as transaction:
            transaction.create(PAYMENTS)
            transaction.append(PAYMENTS, PAYMENTS.own_columns(payments))
    return database.read(PAYMENTS)


def condensed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored copy of the titles in place, adding a ``row_count`` per distinct row."""
    database = Database.temporary(spark, "hr")
    stored_titles = database.store(TITLES, titles(spark, data_dir))
    return database.store(TITLES, key_counts(stored_titles, stored_titles.columns))


def transferred_bonus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bonuses in the JDBC source, load the totals into the JDBC target and read them back."""
    with (
        jdbc.configured_connection(spark, "source") as source,
        jdbc.configured_connection(spark, "target") as target,
    ):
        payments = bonuses(spark, data_dir).toDF("WORKER_ID", "AMOUNT")
        jdbc_tables.bulk_load(payments, source, "bonuses", indexed=["WORKER_ID"])
        totals = jdbc.extract_totals(
            spark, source, "bonuses", "WORKER_ID", "SUM(AMOUNT) AS TOTAL"
        )
        jdbc_tables.bulk_load(totals, target, "bonus_totals")
        loaded_totals = jdbc.read_jdbc(spark, target, "bonus_totals")
        return materialize(loaded_totals.toDF("worker_id", "bonus_total"))

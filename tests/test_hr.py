import pytest
from pyspark.sql import functions as F

from tablewright.plans.hr import inspection, jobs, reports, sql
from tests.comparison import assert_rows, connect


@pytest.fixture
def workers(table):
    # Fictional workers.
    rows = [
        (1, "Al", "Ng", 300_000, "HR"),
        (2, "Bo", "Weiß", 250_000, "HR"),
        (3, None, "Wu", 80_000, "Admin"),
        (4, "Di", "Ma", 90_000, "Admin"),
        (5, "Ed", "Oz", None, None),
    ]
    schema = "worker_id long, first_name string, last_name string, salary long, department string"
    return table(rows, schema)


@pytest.fixture
def titles(table):
    rows = [
        (1, "Manager"),
        (3, "Asst. MANAGERESS"),
        (3, "Asst. MANAGERESS"),
        (5, None),
        (None, "x"),
    ]
    return table(rows, "worker_ref_id long, worker_title string")


@pytest.fixture
def bonuses(table):
    rows = [
        (1, 5000),
        (1, 4500),
        (2, 1),
        (2, None),
        (2, None),
        (3, -80_013),
        (None, None),
    ]
    return table(rows, "worker_ref_id long, bonus_amount long")


def test_high_earner_threshold_is_exclusive(workers):
    assert_rows(reports.count_high_earners(workers, "HR", 250_000), [(1,)])


def test_title_reports_preserve_duplicate_title_rows(workers, titles):
    assert_rows(
        reports.get_workers_paid_below_average(workers, titles).select("last_name"),
        [("Wu",)] * 2,
    )
    assert_rows(
        reports.find_workers_by_title(workers, titles, "manager"),
        [(1, "Al Ng"), (3, None), (3, None)],
    )


@pytest.mark.parametrize(
    "salary_type, monthly", [("long", 25_791), ("decimal(18,2)", 25_792)]
)
def test_monthly_compensation(workers, titles, bonuses, salary_type, monthly):
    typed_workers = workers.withColumn("salary", F.col("salary").cast(salary_type))
    compensation = reports.compute_monthly_compensation(
        typed_workers, titles, bonuses
    ).select("worker_id", "monthly_comp")
    assert_rows(compensation, [(1, monthly), (3, -1), (3, -1), (5, None)])


def test_workers_without_bonus_includes_one_row_per_null_amount(workers, bonuses):
    expected = [(2, "BO WEISS"), (2, "BO WEISS"), (4, "DI MA"), (5, "ED OZ")]
    assert_rows(reports.get_workers_without_bonus(workers, bonuses), expected)


def test_deletes_only_workers_without_child_rows(database, workers, titles, bonuses):
    database.store(jobs.WORKERS, workers)
    delete_results = jobs.delete_workers(
        database, F.col("department") == "Admin", titles, bonuses
    )
    assert_rows(delete_results, [(3, 2, 1, False), (4, 0, 0, True)])
    assert_rows(database.read(jobs.WORKERS), workers.filter("worker_id != 4").collect())


def test_salary_list_is_sorted(spark, small_data):
    actual = inspection.salary_list(spark, small_data).collect()
    assert actual == connect(small_data).sql(sql.SALARY_LIST).fetchall()

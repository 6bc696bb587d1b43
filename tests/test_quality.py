import pytest

from tablewright.operators.constraints import IntegrityError, check_not_null
from tablewright.plans.quality import jobs
from tests.comparison import assert_rows


@pytest.fixture
def check(table):
    return check_not_null(
        table([(1, "x"), (2, None)], "id long, name string"), "id", ["name"]
    )


def test_abort_raises_only_on_violation(check):
    with pytest.raises(IntegrityError, match="names fails"):
        jobs.enforce_checks({"names": check})
    assert_rows(
        jobs.enforce_checks({"names": check_not_null(check.passed, "id", ["name"])})[
            "names"
        ],
        [],
    )


def test_quarantine_stores_failed_rows_and_reports_violations(check, database):
    assert_rows(
        jobs.enforce_checks({"names": check}, jobs.QUARANTINE, database)["names"],
        [(2, "name")],
    )
    assert_rows(database.read(jobs.failed_rows_table("names")), [(2, None)])


def test_quarantine_requires_database(check):
    with pytest.raises(ValueError):
        jobs.enforce_checks({"names": check}, jobs.QUARANTINE)

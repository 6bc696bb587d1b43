"""Enforce integrity checks by aborting the job or quarantining failed rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tablewright.operators.constraints import CheckResult, IntegrityError
from tablewright.session import run_concurrently
from tablewright.sources.database import Database, Table

ABORT, QUARANTINE = "abort", "quarantine"


def failed_rows_table(check_name: str) -> Table:
    """Return the quarantine table that stores the full rows that failed a check."""
    return Table(f"{check_name}_failed_rows")


def violations_table(check_name: str) -> Table:
    """Return the table that stores a check's violation report."""
    return Table(f"{check_name}_violations")


def enforce_checks(
    checks: Mapping[str, CheckResult],
    on_violation: str = ABORT,
    database: Database | None = None,
) -> dict[str, DataFrame]:
    """Run the checks and return their violations, keyed by check name.

    In 'abort' mode, any violation raises ``IntegrityError``. In 'quarantine' mode, failed rows and
    violation reports are written to ``database``, and the caller continues with each check's
    passed rows.
    """
    if on_violation == ABORT:
        for name, check in checks.items():
            example = check.violations.first()
            if example:
                raise IntegrityError(
                    f"{name} fails its check, for example at {example.asDict()}"
                )
        return {name: check.violations.limit(0) for name, check in checks.items()}
    if on_violation != QUARANTINE or database is None:
        raise ValueError(
            f"choose '{ABORT}', or '{QUARANTINE}' with a database to write to"
        )

    outputs = {failed_rows_table(name): check.failed for name, check in checks.items()}
    outputs |= {
        violations_table(name): check.violations for name, check in checks.items()
    }
    with database.transaction() as transaction:
        writes = [
            partial(transaction.replace, table, df) for table, df in outputs.items()
        ]
        run_concurrently(database.spark, *writes)
    return {name: transaction.read(violations_table(name)) for name in checks}

"""Entry points that validate the tables in ``data_dir`` and return the violations.

Each quarantines the failed rows, or raises ``IntegrityError`` if ``on_violation`` is 'abort'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import constraints
from tablewright.operators.constraints import CheckResult
from tablewright.operators.joins import union_all
from tablewright.plans.courses.schema import INSERT
from tablewright.plans.incidents import schema as incidents
from tablewright.plans.quality.jobs import QUARANTINE, enforce_checks
from tablewright.sources.database import Database
from tablewright.sources.tables import read_table

# Table name -> expected primary key columns.
PRIMARY_KEYS = {
    "strike_records": ["rid"],
    "worker_titles": ["worker_ref_id", "worker_title"],
}

# Child table -> (foreign key column, parent table, parent key column).
FOREIGN_KEYS = {
    "worker_titles": ("worker_ref_id", "workers", "worker_id"),
    "worker_bonuses": ("worker_ref_id", "workers", "worker_id"),
    "albums": ("artist_id", "artists", "artist_id"),
    "tracks": ("album_id", "albums", "album_id"),
}


def _run_checks(
    spark: SparkSession, on_violation: str, **checks: CheckResult
) -> dict[str, DataFrame]:
    return enforce_checks(checks, on_violation, Database.temporary(spark, "quarantine"))


def check_not_null(
    spark: SparkSession, data_dir: str, on_violation: str = QUARANTINE
) -> DataFrame:
    """Report the required arguments that are null in each incident request."""
    requests = read_table(spark, data_dir, "incident_requests").distinct()
    check = constraints.check_not_null(requests, "seq", incidents.REQUIRED_ARGUMENTS)
    return _run_checks(spark, on_violation, requests=check)["requests"]


def check_domain(
    spark: SparkSession, data_dir: str, on_violation: str = QUARANTINE
) -> DataFrame:
    """Report strike record values that are outside the allowed set or exceed the length limit."""
    domains = [
        constraints.allowed_set("pilot_warned_flag", incidents.WARNING_FLAGS),
        constraints.allowed_set("sky_conditions", incidents.SKY_CONDITIONS),
        *(
            constraints.max_length(column, incidents.MAX_TEXT_LENGTH)
            for column in incidents.LENGTH_LIMITED_COLUMNS
        ),
    ]
    strikes = read_table(spark, data_dir, "strike_records")
    check = constraints.check_domains(strikes, "line_no", domains)
    return _run_checks(spark, on_violation, strikes=check)["strikes"]


def check_email(
    spark: SparkSession, data_dir: str, on_violation: str = QUARANTINE
) -> DataFrame:
    """Report author inserts with a malformed email address."""
    changes = read_table(spark, data_dir, "author_changes")
    inserts = changes.filter(F.col("dml_type") == INSERT).distinct()
    check = constraints.check_email(inserts, "seq", "email")
    return _run_checks(spark, on_violation, inserts=check)["inserts"]


def check_primary_key(
    spark: SparkSession, data_dir: str, on_violation: str = QUARANTINE
) -> DataFrame:
    """Report duplicate and null primary keys in ``strike_records`` and ``worker_titles``."""
    checks = {
        table: constraints.check_primary_key(read_table(spark, data_dir, table), key)
        for table, key in PRIMARY_KEYS.items()
    }

    def to_report(table: str, violations: DataFrame) -> DataFrame:
        key = F.array(*(F.col(column).cast("string") for column in PRIMARY_KEYS[table]))
        key_cols = (F.get(key, i).alias(f"key_{i + 1}") for i in range(2))
        return violations.select(
            F.lit(table).alias("table_name"), *key_cols, "reason", "row_count"
        )

    return union_all(
        [
            to_report(*item)
            for item in _run_checks(spark, on_violation, **checks).items()
        ]
    )


def check_foreign_key(
    spark: SparkSession, data_dir: str, on_violation: str = QUARANTINE
) -> DataFrame:
    """Report foreign keys that reference a missing worker, artist or album."""
    checks = {}
    for name, (column, parent, key) in FOREIGN_KEYS.items():
        child_df = read_table(spark, data_dir, name)
        parent_df = read_table(spark, data_dir, parent)
        checks[name] = constraints.check_foreign_key(
            child_df, column, parent_df.select(key)
        )
    reports = _run_checks(spark, on_violation, **checks)
    return union_all(
        [
            reports[name].select(F.lit(name).alias("child_table"), "*")
            for name in reports
        ]
    )

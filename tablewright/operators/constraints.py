"""Relational integrity constraints, implemented as checks over whole DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import is_email
from tablewright.operators.joins import semi_join, anti_join

INVALID_EMAIL = "Invalid email address"


class IntegrityError(Exception):
    """Raised when rows violate a constraint. No changes have been applied."""


class CheckResult(NamedTuple):
    """The rows that passed and failed a constraint check, with a report of the violations."""

    passed: DataFrame
    failed: DataFrame
    violations: DataFrame


class Domain(NamedTuple):
    """A named constraint on one column's values, violated only where ``holds`` is false."""

    column: str
    rule: str
    holds: Column


def allowed_set(column: str, values: Iterable[str]) -> Domain:
    """Require the column to exactly match one of ``values``."""
    return Domain(column, "allowed_set", F.col(column).isin(*values))


def max_length(column: str, max_chars: int) -> Domain:
    """Limit the column's length to ``max_chars`` code points."""
    return Domain(column, "max_length", F.length(column) <= max_chars)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return any_of(F.col(name).isNull() for name in columns)


def first_failure(failures: Mapping[str, Column]) -> Column:
    """Return the first reason whose condition is true, or null. Null conditions do not fail."""
    (reason, condition), *rest = failures.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]), rest, F.when(condition, reason)
    )


def _split_valid_invalid(
    df: DataFrame, is_invalid: Column
) -> tuple[DataFrame, DataFrame]:
    return df.filter(~is_invalid.eqNullSafe(True)), df.filter(is_invalid)


def check_domains(df: DataFrame, id_col: str, domains: Sequence[Domain]) -> CheckResult:
    """Report ``column_name``, ``rule`` and ``value`` for every violation in every row."""
    valid_df, invalid_df = _split_valid_invalid(
        df, any_of(~domain.holds for domain in domains)
    )
    rule_results = [
        F.struct(
            F.lit(domain.column).alias("column_name"),
            F.lit(domain.rule).alias("rule"),
            F.col(domain.column).cast("string").alias("value"),
            domain.holds.alias("holds"),
        )
        for domain in domains
    ]
    violations = invalid_df.select(id_col, F.inline(F.array(*rule_results))).filter(
        ~F.col("holds")
    )
    return CheckResult(valid_df, invalid_df, violations.drop("holds"))


def check_not_null(
    df: DataFrame, id_col: str, required_cols: Sequence[str]
) -> CheckResult:
    """Report the ``column_name`` of every null in a required column."""
    domains = [
        Domain(name, "not_null", F.col(name).isNotNull()) for name in required_cols
    ]
    result = check_domains(df, id_col, domains)
    return result._replace(violations=result.violations.select(id_col, "column_name"))


def check_email(df: DataFrame, id_col: str, column: str) -> CheckResult:
    """Report malformed email addresses. Nulls pass the check."""
    valid_df, invalid_df = _split_valid_invalid(df, ~is_email(F.col(column)))
    violations = invalid_df.select(id_col, column, F.lit(INVALID_EMAIL).alias("reason"))
    return CheckResult(valid_df, invalid_df, violations)


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct key with its ``row_count``."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count"))


def check_primary_key(df: DataFrame, key: Sequence[str]) -> CheckResult:
    """Report keys that contain a null or are duplicated. All rows with such a key fail."""
    reason = first_failure(
        {"null_key": any_null(key), "repeated_key": F.col("row_count") > 1}
    )
    counts_df = key_counts(df, key).select(*key, reason.alias("reason"), "row_count")
    violations = counts_df.filter(F.col("reason").isNotNull())
    return CheckResult(
        anti_join(df, violations, key), semi_join(df, violations, key), violations
    )


def find_missing_parent_keys(
    child_df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent_keys``, with their ``row_count``."""
    referenced_keys = key_counts(child_df.filter(F.col(column).isNotNull()), [column])
    return referenced_keys.join(parent_keys.toDF(column), column, "left_anti")


def check_foreign_key(
    child_df: DataFrame, column: str, parent_keys: DataFrame
) -> CheckResult:
    """Report each ``missing_key`` referenced by child rows. Null foreign keys pass the check."""
    missing_keys = find_missing_parent_keys(child_df, column, parent_keys)
    return CheckResult(
        anti_join(child_df, missing_keys, [column]),
        semi_join(child_df, missing_keys, [column]),
        missing_keys.withColumnRenamed(column, "missing_key"),
    )

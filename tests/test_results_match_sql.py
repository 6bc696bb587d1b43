"""Test that entry points match the reference queries in their package's ``sql`` module."""

import importlib

import pytest

from tablewright.entry_points import discover_entry_points
from tests.comparison import assert_matches_sql, plan_of, recorded_writes

ENTRY_POINTS = discover_entry_points()
PACKAGES = sorted(
    {function.__module__.rpartition(".")[0] for function in ENTRY_POINTS.values()}
)
STATEMENTS = {
    f"{package.rpartition('.')[2]}.{name.lower()}": statement
    for package in PACKAGES
    for name, statement in vars(importlib.import_module(f"{package}.sql")).items()
    if name.isupper() and not name.startswith("_")
}


def assert_scalable(df) -> None:
    plan = plan_of(df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.fixture(scope="module")
def written():
    with recorded_writes() as writes:
        yield writes


def test_average_price_matches_sql_without_null_amounts(spark, small_data):
    name = "invoices.invoice_average_price"
    assert_matches_sql(
        ENTRY_POINTS[name](spark, small_data), STATEMENTS[name], small_data
    )

import pytest

from tablewright.plans.invoices import inspection, jobs, pricing
from tablewright.sources.tables import read_table
from tests.comparison import assert_rows, collect_row_counts
from tests.samples import stopped_at_commit

LINE_COLUMNS = "invoice_id long, quantity double, amount double"


def test_discounts_overwrite_existing_price_and_preserve_other_columns(database, table):
    existing = [(1, "stale", "a"), (2, None, "b"), (3, None, "c"), (4, "stale", "d")]
    database.store(
        jobs.INVOICES,
        table(existing, "o_orderkey long, disc_price string, note string"),
    )
    rows = [
        (1, 5.0, 100.0),
        (2, 5.0, 100.0),
        (2, 1.0, None),
        (3, 9.0, None),
        (99, 1.0, 1.0),
    ]
    line_items_df = table(rows, LINE_COLUMNS)
    with stopped_at_commit():
        jobs.write_discounts(database, line_items_df)
    assert_rows(database.read(jobs.INVOICES), existing)
    for _ in range(2):
        assert jobs.write_discounts(database, line_items_df) == 4
        expected = [(1, "a", 100.0), (2, "b", 90.0), (3, "c", None), (4, "d", None)]
        assert_rows(database.read(jobs.INVOICES), expected)


@pytest.mark.parametrize(
    "amounts, mean",
    [([1.0, 1.01], 1.0), ([1.01, 1.02], 1.02), ([1.0, None], None), ([], None)],
)
def test_average_amount_rounds_half_to_even_and_propagates_nulls(table, amounts, mean):
    line_items_df = table([(1, 1.0, amount) for amount in amounts], LINE_COLUMNS)
    assert_rows(pricing.average_amount(line_items_df), [(mean,)])


@pytest.mark.parametrize(
    "points, fit",
    [
        (
            [(1.0, 5.0), (2.0, 7.0), (3.0, 9.0), (None, 1.0), (4.0, None)],
            (3, 2.0, 3.0, 1.0),
        ),
        ([(0.1, 5.0), (0.1, 7.0), (0.1, 9.0)], (3, None, None, None)),
        ([(1.0, 5.0), (2.0, 5.0)], (2, 0.0, 5.0, None)),
        ([], (0, None, None, None)),
    ],
)
def test_linear_regression_of_total_on_item_count(table, points, fit):
    totals_df = table(points, "number_of_items double, total double")
    assert_rows(pricing.fit_total_regression(totals_df), [fit])


def test_preview_returns_ten_source_invoices(spark, small_data):
    row_counts = collect_row_counts(inspection.preview_invoices(spark, small_data))
    assert len(row_counts) == 10 and row_counts <= collect_row_counts(
        read_table(spark, small_data, "orders")
    )

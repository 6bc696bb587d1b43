"""Test that operators return the same rows when lost shuffle output forces stage retries."""

import pytest

from tablewright.llm import queries
from tests.comparison import collect_row_counts


@pytest.mark.parametrize(
    "query",
    [
        queries.removed_repeats,
        queries.packed_pieces,
        queries.shared_prefixes,
        queries.license_findings,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    request, spark, small_data, query
):
    expected = collect_row_counts(query(spark, small_data))
    assert (
        collect_row_counts(
            query(request.getfixturevalue("unreliable_spark"), small_data)
        )
        == expected
    )

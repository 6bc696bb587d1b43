from __future__ import annotations

import pyarrow.parquet as pq
import pytest

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row_key document utf8 node leader bucket count pool ids spans repeats line_numbers key_high "
    "owner shard at symbols start end kept failed_rule n_words token score digest part prefix"
).split()


@pytest.fixture(scope="session")
def with_clashes():
    def add_conflicting_columns(df):
        return df.selectExpr(
            "*", *(f"'other' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
        )

    return add_conflicting_columns


@pytest.fixture(scope="session")
def corpus(table, with_clashes):
    """Build a multi-partition corpus from (id, text) pairs, with extra conflicting columns."""

    def create_corpus(rows):
        return with_clashes(
            table(list(rows), "doc_id long, text string").repartition(3)
        )

    return create_corpus


@pytest.fixture(scope="session")
def documents(medium_data) -> list[tuple[int, str]]:
    arrow_table = pq.read_table(
        f"{medium_data}/documents.parquet", columns=["doc_id", "text"]
    )
    return [(row["doc_id"], row["text"]) for row in arrow_table.to_pylist()]

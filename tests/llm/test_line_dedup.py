from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import line_dedup, queries
from tablewright.llm.cuckoo import CuckooFilter, FilterFullError
from tablewright.llm.line_dedup import COUNTS, FILTERS, REFERENCES, LineIndex
from tests.comparison import assert_rows, snapshot_tables
from tests.llm import plain


def make_docs_with_shared_lines(seed: int, doc_ids, pool_size: int) -> list[tuple]:
    """Generate documents from a shared pool of lines, with case and whitespace variants."""
    rng = Random(seed)
    templates = ["line é{}", "LINE é{}", " \tline é{}\r", "LINE É{}", "{}", ""]

    def sample_line() -> str:
        return rng.choice(templates).format(rng.randrange(pool_size))

    return [
        (doc_id, "\n".join(sample_line() for _ in range(rng.randint(1, 12))))
        for doc_id in doc_ids
    ]


def assert_deduplicates(index, corpus, rows) -> None:
    result = index.dedup(corpus(rows)).select(
        "doc_id", "n_lines", F.size("dropped"), "kept_text"
    )
    assert_rows(
        result, plain.remove_common_lines(rows, index.min_chars, index.min_docs)
    )


def test_cuckoo_filter_supports_lookup_and_removal_with_low_false_positive_rate():
    present, removed, absent = np.random.default_rng(0).integers(
        -(2**63), 2**63, (3, 20_000)
    )
    cuckoo = CuckooFilter(CuckooFilter.of(np.append(present, removed)).to_bytes())
    cuckoo.remove(removed)
    assert cuckoo.contains(present).all()
    assert cuckoo.contains(np.append(removed, absent)).mean() < 0.001


def test_cuckoo_filter_reaches_high_load_factor_before_raising():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 4097)
    cuckoo = CuckooFilter(bytes(2 * 4096))
    cuckoo.add(hashes[:3700])
    assert cuckoo.contains(hashes[:3700]).all()
    with pytest.raises(FilterFullError):
        cuckoo.add(hashes[3700:])


def test_edge_case_rows_with_broadcast_and_partitioned_filters(
    database, corpus, monkeypatch
):
    long_text = "\n".join(f"line é{i % 40}" for i in range(100_000))
    rows = [
        *plain.EDGE_CASE_ROWS,
        *make_docs_with_shared_lines(0, [*range(30), 4, 4, None, None], 20),
        (7, long_text),
    ]
    rows += rows[-5:-1]
    index = LineIndex.create(database, min_chars=7, min_docs=3, shards=3)
    index.insert(corpus(rows))
    assert_deduplicates(index, corpus, rows)
    monkeypatch.setattr(line_dedup, "LARGEST_BROADCAST_BYTES", -1)
    assert_deduplicates(index, corpus, rows)
    restored_text = line_dedup.restore_text(
        F.col("kept_text"), F.col("dropped"), F.col("n_lines")
    )
    restored_df = index.dedup(corpus(rows)).select("doc_id", restored_text)
    assert_rows(restored_df, [(doc_id, text or "") for doc_id, text in rows])


def test_incremental_inserts_and_deletes_match_full_rebuild(database, corpus):
    first_batch = make_docs_with_shared_lines(1, range(10), 5)
    second_batch = make_docs_with_shared_lines(2, range(10, 200), 60)
    LineIndex.create(database, min_chars=7, min_docs=3, shards=2).insert(
        corpus(first_batch)
    )
    index = LineIndex(database)
    initial_snapshot = snapshot_tables(database, REFERENCES, COUNTS)

    index.insert(corpus(first_batch + second_batch))
    assert_deduplicates(index, corpus, first_batch + second_batch)
    index.delete(corpus([*second_batch, (999, "never inserted")]))
    assert snapshot_tables(database, REFERENCES, COUNTS) == initial_snapshot
    assert_deduplicates(index, corpus, first_batch)
    filters = [
        np.frombuffer(row.slots, "<u2") for row in database.read(FILTERS).collect()
    ]
    assert (
        sum(map(np.count_nonzero, filters))
        == database.read(COUNTS).filter("n_docs > 2").count()
    )

    index.insert(corpus(second_batch[:20]))
    assert_deduplicates(index, corpus, first_batch + second_batch[:20])


def test_strip_preserves_rows_and_schema(corpus):
    shared_line = "A shared line that is exactly forty long"
    rows = [(i, f"own {i}\n{shared_line}") for i in range(5)] + [(5, None)]
    docs_df = corpus(rows).withColumn("n_chars", F.lit(-1))
    stripped_df = LineIndex.of(docs_df).strip(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    expected = [
        *((i, f"own {i}", 5) for i in range(4)),
        (*rows[4], 46),
        (5, None, None),
    ]
    assert_rows(stripped_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_corpus(corpus):
    assert_deduplicates(LineIndex.of(corpus([])), corpus, [])


def test_removes_common_lines_from_corpus(spark, medium_data, documents):
    expected = [
        (*row[:3], plain.digest(row[3])) for row in plain.remove_common_lines(documents)
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.deduplicated_lines(spark, medium_data), expected)

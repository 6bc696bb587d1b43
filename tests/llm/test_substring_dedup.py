from operator import itemgetter
from random import Random

import numpy as np
import pytest

from tablewright.llm import queries, substring_dedup, suffix_array
from tests.comparison import assert_rows
from tests.llm import plain

SEQUENCE_SCHEMA = "sequence long, symbols array<long>"


def assert_removes_duplicate_substrings(corpus, rows, window: int) -> None:
    result = substring_dedup.remove_repeats(corpus(rows), window).collect()
    actual = [
        (doc_id, size, [*map(tuple, spans)], bytes(deduplicated))
        for doc_id, size, spans, deduplicated in result
    ]
    assert sorted(actual, key=repr) == sorted(
        plain.remove_duplicate_substrings(rows, window), key=repr
    )


def make_overlapping_docs(seed: int, window: int, count: int) -> list[tuple]:
    """Generate documents by concatenating overlapping, roughly window-sized substrings of a few sources."""
    rng = Random(seed)
    sources = [
        plain.generate_prose(seed + i, 4 * window).replace("o", "ö")
        for i in range(count // 4)
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.randint(window // 2, 3 * window)
        ]

    return [
        (100 + i, "".join(sample_substring() for _ in range(rng.randint(1, 6))))
        for i in range(count)
    ]


@pytest.mark.parametrize("depth", [1, 3, 27])
def test_suffixes_are_sorted_to_the_given_depth(table, depth):
    rng = Random(depth)
    sequences = [rng.choices([1, 2, 3], [6, 1, 1], k=i % 28) for i in range(120)]
    num_symbols = sum(map(len, sequences))
    ranks = suffix_array.compute_suffix_ranks(
        table(enumerate(sequences), SEQUENCE_SCHEMA), num_symbols, depth
    ).collect()
    sorted_rows = sorted(ranks, key=lambda row: row.rank)
    actual = [sequences[row.sequence][row.at :][:depth] for row in sorted_rows]
    assert actual == sorted(
        sequence[offset:][:depth]
        for sequence in sequences
        for offset in range(len(sequence))
    )


def test_identical_suffixes_are_distributed_across_buckets(table):
    duplicates_df = table([(i, [5, 6, 7]) for i in range(3000)], SEQUENCE_SCHEMA)
    ranks = suffix_array.compute_suffix_ranks(duplicates_df, 9000, 3).collect()
    assert (
        np.bincount([row.rank >> suffix_array.POSITION_BITS for row in ranks]).max()
        < 1000
    )


@pytest.mark.parametrize("depth", [3, 8])
def test_near_duplicates_are_sorted_without_bucket_skew(table, settings, depth):
    settings({"spark.sql.shuffle.partitions": "50"})
    rng = Random(0)
    shared_symbols = rng.sample(range(1, 1000), 12)
    sequences = [
        [
            *rng.sample(range(1000, 10**6), i % 3),
            *shared_symbols,
            rng.randrange(1, 10**6),
        ]
        for i in range(3000)
    ]
    num_symbols = sum(map(len, sequences))
    ranks = suffix_array.compute_suffix_ranks(
        table(enumerate(sequences), SEQUENCE_SCHEMA), num_symbols, depth
    ).collect()
    prefixes = [
        sequences[row.sequence][row.at :][:depth]
        for row in sorted(ranks, key=itemgetter(2))
    ]
    bucket_sizes = np.bincount(
        [row.rank >> suffix_array.POSITION_BITS for row in ranks]
    )
    assert prefixes == sorted(prefixes) and bucket_sizes.max() < 3 * np.median(
        bucket_sizes
    )


def test_phrase_parsing_is_independent_of_chunk_size(monkeypatch):
    parser = substring_dedup.PhraseParser(40)
    text = plain.generate_prose(0, 500).encode()
    unchunked = parser.parse(text)
    monkeypatch.setattr(substring_dedup, "POSITIONS_AT_ONCE", 37)
    assert all(map(np.array_equal, parser.parse(text), unchunked))
    assert unchunked[3].sum() == len(text) - 40 + 1


def test_short_windows_on_edge_case_and_periodic_texts(corpus):
    rng = Random(0)
    binary = [(500 + i, "".join(rng.choices("ab", k=i))) for i in range(60)]
    periodic = [
        (600, "x" * 16),
        (601, "y" * 17),
        (602, "\0" * 40),
        (603, "abc" * 30 + "d"),
    ]
    duplicates = [(700, "a row that comes twice over")] * 2 + [
        (None, "z" * 20),
        (700, "q" * 16),
    ]
    rows = [
        *plain.EDGE_CASE_ROWS,
        *binary,
        *periodic,
        *duplicates,
        *make_overlapping_docs(1, 16, 100),
    ]
    assert_removes_duplicate_substrings(corpus, rows, 16)


def test_duplicate_substrings_at_window_size_boundary(corpus):
    rows = make_overlapping_docs(2, 400, 120)
    for length in range(395, 406):
        passage = plain.generate_prose(1000 + length, 200)[:length]
        rows += [
            (length, f"{plain.generate_prose(length, 30)}[{passage}]"),
            (-length, f"({passage})"),
        ]
        rows += [(2000 + length, plain.generate_prose(2000 + length, 200)[:length])] * 2
    shared_text = plain.generate_prose(3000, 90)
    rows += [(3000 + i, f"{i} {shared_text} {i}") for i in range(500)]
    rows.append(
        (
            9000,
            f"{plain.generate_prose(4000, 60_000)} {plain.generate_prose(4000, 20_000)}",
        )
    )
    assert_removes_duplicate_substrings(corpus, rows, 400)


def test_empty_or_duplicate_free_corpus(corpus):
    assert_removes_duplicate_substrings(corpus, [], 400)
    assert_removes_duplicate_substrings(
        corpus, [(1, plain.generate_prose(0, 500)), (2, None)], 400
    )


def test_removed_repeats_query_matches_reference(spark, medium_data, documents):
    expected = []
    for doc_id, size, spans, deduplicated in plain.remove_duplicate_substrings(
        documents, 400
    ):
        removed_bytes = size - len(deduplicated)
        duplicate_stats = bool(spans), removed_bytes / (size or 1)
        expected.append(
            (
                doc_id,
                size,
                removed_bytes,
                len(spans),
                plain.digest(deduplicated),
                *duplicate_stats,
            )
        )
    assert_rows(queries.removed_repeats(spark, medium_data), expected)

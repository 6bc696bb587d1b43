from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from tablewright.llm import bit_slices, queries, simhash, tiles
from tests.comparison import assert_rows
from tests.llm import plain


def make_near_duplicate_chain(count: int) -> list[tuple]:
    """Generate documents that each differ from the previous one by a single word."""
    rng = Random(0)
    words = plain.generate_prose(0, 250).split()
    rows = []
    for doc_id in rng.sample(range(100, 100 + count), count):
        words[rng.randrange(len(words))] = f"w{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 30, 63])
def test_bit_sliced_search_matches_brute_force_hamming_search(radius, monkeypatch):
    monkeypatch.setattr(bit_slices, "COMPARISONS_AT_ONCE", 100)
    rng = Random(radius)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (
        rng.sample(range(64), rng.choice([0, 1, 2, 3, 4, 32, 64])) for _ in range(300)
    )
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    starts, ends = np.sort(np.random.default_rng(0).integers(0, 301, (2, 300)), axis=0)
    pair_batches = bit_slices.find_pairs_within_radius(
        np.array(fingerprints, np.uint64), starts, ends, radius
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (i, j)
        for i in range(300)
        for j in range(starts[i], ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("fingerprints, count", [(1000, 5), (10**9, 15), (10**11, 35)])
def test_any_four_bits_are_excluded_by_at_least_one_mask(fingerprints, count):
    masks = simhash.bucket_masks(fingerprints, 4, 8192)
    rng = Random(0)
    assert len(masks) == count
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_skewed_bucket_splits_into_bounded_tiles_covering_each_pair_once(table):
    members_df = table([(i // 100, i) for i in range(105)], "bucket long, node long")
    pair_counts = Counter()
    for _, tile in groupby(
        tiles.in_tiles(members_df, 20).collect(), itemgetter(*tiles.TILE_KEY)
    ):
        tile = list(tile)
        assert len(tile) <= 60
        pairs = (
            pair for pair in combinations(tile, 2) if pair[0].side == -pair[1].side
        )
        pair_counts.update(tuple(sorted(row.node for row in pair)) for pair in pairs)
    assert pair_counts == Counter(
        [*combinations(range(100), 2), *combinations(range(100, 105), 2)]
    )


@pytest.mark.parametrize("chunk_rows", [4, 8192])
def test_groups_match_all_pairs_comparison(corpus, settings, chunk_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        *plain.EDGE_CASE_ROWS,
        *make_near_duplicate_chain(200),
        (None, ""),
        (9000, "long text " * 100_000),
    ]
    expected = plain.simhash_groups(rows)
    assert 20 < len({group for *_, group in expected}) < 150
    expected_signed = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, group)
        for doc_id, fingerprint, group in expected
    ]
    assert_rows(
        simhash.near_duplicates(corpus(rows), chunk_rows=chunk_rows), expected_signed
    )


def test_deduplication_keeps_one_full_row_per_group(corpus):
    text_a, text_b, text_c = (plain.generate_prose(seed, 60) for seed in range(3))
    duplicates = [(doc_id, text_a.upper()) for doc_id in range(5, 2000)]
    docs_df = corpus(
        [
            (4, text_a),
            (4, text_a),
            (None, text_a),
            (4, text_b),
            (None, text_c),
            (2, None),
            *duplicates,
        ]
    )
    deduplicated_df = simhash.deduplicate_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, text_a), (4, text_b), (None, text_c), (2, None)],
    )


def test_empty_corpus(corpus):
    assert simhash.near_duplicates(corpus([])).isEmpty()


def test_simhash_groups_query_matches_reference(spark, medium_data, documents):
    expected = [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in plain.simhash_groups(documents)
    ]
    assert_rows(queries.simhash_groups(spark, medium_data), expected)

"""Distributed suffix sorting over many sequences using the difference-cover (DC3) algorithm.

Positions 1 and 2 modulo 3 form the sample. The triples starting there are sorted and replaced by
their ranks (lexicographic names), and the suffixes of the reduced strings are sorted recursively.
Any two positions both land in the sample after a common shift of at most two, so the remaining
suffixes can be merged in by
comparing two symbols and a rank (Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array
construction", 2006; Kulla and Sanders, "Scalable parallel suffix array construction", 2007).

Sequences are zero-terminated and concatenated into pages of bounded size. Every sort is a sample
sort across all executors: each page's keys are range-partitioned into buckets, and their ranks are
shuffled back. All keys for one (page, bucket) pair are packed into a single row. Even equal keys
are spread across tasks, and splitters are fixed up front, so a retried task sees the same rows.

The input is a materialized table with a unique ``sequence`` id and an array of positive ``symbols``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm.vectors import as_lists, as_matrix
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize

PAGE_SYMBOLS = 2**15
BUCKETS_PER_PARTITION = 4
MAX_MEAN_BUCKET_SIZE = 2**20
SAMPLES_PER_BUCKET = 16

# A rank stores the bucket id in its high bits and the 1-based position in this many low bits.
POSITION_BITS = 32
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SHUFFLE_BLOCK_SCHEMA = "target long, source long, rows binary"


def _decode_int64(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.int64)


def _pack_shuffle_blocks(
    source: int, targets: np.ndarray, rows: np.ndarray
) -> tasks.Columns:
    """Serialize matrix rows into one ``SHUFFLE_BLOCK_SCHEMA`` record per target."""
    order = np.argsort(targets, kind="stable")
    unique_targets, starts = np.unique(targets[order], return_index=True)
    offsets = (np.append(starts, len(rows)) * rows[0].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(rows[order].tobytes())]
    payloads = pa.Array.from_buffers(pa.binary(), len(unique_targets), buffers)
    return unique_targets, np.full(len(unique_targets), source), payloads


def _shuffle_and_apply(
    blocks: DataFrame, width: int, func: Callable, schema: str
) -> DataFrame:
    """Shuffle blocks by target and call ``func`` with each target, its per-row sources and rows."""

    def process_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        partition_blocks = (
            block for batch in batches for block in tasks.iter_rows(batch)
        )
        for target, target_blocks in groupby(partition_blocks, itemgetter(0)):
            _, sources, payloads = zip(*target_blocks)
            rows = _decode_int64(b"".join(payloads)).reshape(-1, width)
            counts = np.fromiter(map(len, payloads), np.int64) // rows[0].nbytes
            yield func(target, np.repeat(sources, counts), rows)

    sorted_blocks = blocks.repartition("target").sortWithinPartitions(
        "target", "source"
    )
    return tasks.map_partitions(sorted_blocks, process_partition, schema)


def _lexicographic_le(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return row-wise lexicographic ``left <= right`` for keys given as lists of columns."""
    tail_le = _lexicographic_le(left[1:], right[1:]) if len(left) > 1 else True
    return (left[0] < right[0]) | (left[0] == right[0]) & tail_le


def _buckets(keys: np.ndarray, splitters: np.ndarray, precedes: Callable) -> np.ndarray:
    """Count the splitters preceding each key. Full keys are compared only on ties in column 0."""
    low, high = (
        np.searchsorted(splitters[:, 0], keys[:, 0], side) for side in ("left", "right")
    )
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_after = precedes(splitters[middle], keys[active])
        low[active[is_after]], high[active[~is_after]] = (
            middle[is_after] + 1,
            middle[~is_after],
        )
    return low


class _TripleSort:
    """Sort strategy that assigns lexicographic names to the sampled triples.

    A key holds three symbols and the triple's index in the reduced string. That string contains
    the names for positions 1 modulo 3, a zero separator, and the names for positions 2 modulo 3.
    """

    width = 4

    @staticmethod
    def keys(page: int, symbols: np.ndarray) -> np.ndarray:
        positions = np.append(
            np.arange(1, len(symbols), 3), np.arange(2, len(symbols), 3)
        )
        triples = np.append(symbols, [0, 0])[positions[:, None] + np.arange(3)]
        return np.column_stack(
            [triples, np.arange(len(positions)) + (positions % 3 == 2)]
        )

    @staticmethod
    def in_order(keys: np.ndarray) -> np.ndarray:
        return np.lexsort(keys.T[2::-1])

    @staticmethod
    def dealt(
        page: int, keys: np.ndarray, splitters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign keys to buckets.

        A hot key is almost certainly a splitter. To avoid skew, triples equal to a splitter are
        ranked immediately and routed to a per-page bucket.
        """
        buckets = _buckets(
            keys,
            splitters,
            lambda left, right: _lexicographic_le(left.T[:3], right.T[:3]),
        )
        is_splitter = buckets > 0
        lower_bounds = splitters[buckets[is_splitter] - 1]
        is_splitter[buckets > 0] = (lower_bounds[:, :3] == keys[is_splitter, :3]).all(
            axis=1
        )
        keys[is_splitter, 0] = (buckets[is_splitter] << POSITION_BITS) + 1
        return np.where(is_splitter, -1 - page, buckets), keys

    @classmethod
    def ranks(cls, bucket: int, keys: np.ndarray) -> np.ndarray:
        if bucket < 0:
            return keys[:, 0]
        order = cls.in_order(keys)
        ranks = np.empty(len(keys), np.int64)
        is_new = np.append(True, np.diff(keys[order, :3], axis=0).any(axis=1))
        ranks[order] = (bucket << POSITION_BITS) + 1 + np.cumsum(is_new)
        return ranks


class _SuffixSort:
    """Sort strategy that ranks all suffixes, given the ranks of the sampled suffixes.

    A key holds two symbols, the sample ranks at offsets 0, 1 and 2, and the position. For bucket
    assignment it also holds the page id and a hash of the first ``depth`` symbols (``HEAD``).
    """

    FIRST, SECOND, RANK, AT, PAGE, HEAD = 0, 1, 2, 5, 6, 7
    width = 6
    # The smallest shift that puts both positions in the sample, indexed by their residues mod 3.
    STEPS = np.array([[1, 1, 2], [1, 0, 0], [2, 0, 0]])

    def __init__(self, depth: int):
        self._depth = depth

    def keys(
        self, page: int, symbols: np.ndarray, sample_ranks: np.ndarray
    ) -> np.ndarray:
        count = len(symbols)
        mod1_count = (len(symbols) + 1) // 3
        padded = np.pad(symbols, (0, self._depth))
        ranks = np.zeros(count + 2, np.int64)
        ranks[1:count:3], ranks[2:count:3] = (
            sample_ranks[:mod1_count],
            sample_ranks[mod1_count + 1 :],
        )
        hashes, covered = padded.view(np.uint64), 1
        while step := min(covered, self._depth - covered):
            mixed = hashes[:-step] * HASH_MULTIPLIER
            hashes = (mixed ^ mixed >> 32) * HASH_MULTIPLIER + hashes[step:]
            covered = covered + step
        lookahead = padded, padded[1:], ranks, ranks[1:], ranks[2:]
        columns = (
            *lookahead,
            np.arange(count),
            np.full(count, page),
            hashes.view(np.int64),
        )
        return np.column_stack([column[:count] for column in columns])

    def _merged(self, keys: np.ndarray) -> np.ndarray:
        """Return sort indices that place each unsampled suffix after its sampled predecessor."""
        symbol0, symbol1, rank0, rank1, rank2, positions = keys.T[: self.width]
        residues = positions % 3
        merge_ranks = rank0.copy()
        for residue, sort_keys in {
            1: (rank1, symbol0),
            2: (rank2, symbol1, symbol0),
        }.items():
            indices = np.flatnonzero((residues == 0) | (residues == residue))
            indices = indices[np.lexsort([column[indices] for column in sort_keys])]
            predecessor_ranks = np.maximum.accumulate(rank0[indices])[
                residues[indices] == 0
            ]
            unsampled = indices[residues[indices] == 0]
            merge_ranks[unsampled] = np.maximum(
                merge_ranks[unsampled], predecessor_ranks
            )
        all_indices = np.append(np.flatnonzero(residues), unsampled)
        return all_indices[np.argsort(merge_ranks[all_indices], kind="stable")]

    def in_order(self, keys: np.ndarray) -> np.ndarray:
        order = self._merged(keys)
        tie_groups = np.cumsum(np.diff(keys[order, self.HEAD], prepend=0) != 0)
        return order[
            np.lexsort([keys[order, self.AT], keys[order, self.PAGE], tie_groups])
        ]

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes under a total order, as required for binary search over the splitters.

        Ranks for different residues cover different lengths beyond the sort depth, so they can
        disagree on suffixes that tie within it. Such ties are broken by page and position.
        """
        is_tie = left[:, self.HEAD] == right[:, self.HEAD]
        shifts = self.STEPS[left[:, self.AT] % 3, right[:, self.AT] % 3]
        rank_index = np.arange(len(left)), self.RANK + shifts

        def get_sort_columns(keys: np.ndarray) -> list[np.ndarray]:
            page_or_rank = np.where(is_tie, keys[:, self.PAGE], keys[rank_index])
            return [
                keys[:, self.FIRST],
                keys[:, self.SECOND],
                page_or_rank,
                keys[:, self.AT],
            ]

        return _lexicographic_le(get_sort_columns(left), get_sort_columns(right))

    def dealt(self, page: int, keys: np.ndarray, splitters: np.ndarray) -> tuple:
        return _buckets(keys, splitters, self._precedes), keys[:, : self.width]

    def ranks(self, bucket: int, keys: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(keys), np.int64)
        ranks[self._merged(keys)] = (bucket << POSITION_BITS) + 1 + np.arange(len(keys))
        return ranks


def _sample_sort(
    pages: DataFrame, size: int, strategy: _TripleSort | _SuffixSort
) -> DataFrame:
    """Sort approximately ``size`` keys and materialize the ``ranks`` of each ``page``.

    The last column of each shuffled key is its index in the page's rank array.
    """
    spark = pages.sparkSession
    num_buckets = max(
        BUCKETS_PER_PARTITION * shuffle_partitions(spark), size // MAX_MEAN_BUCKET_SIZE
    )
    sample_fraction = SAMPLES_PER_BUCKET * num_buckets / max(size, 1)

    def iter_page_keys(batches: tasks.Batches) -> Iterator[tuple[int, np.ndarray]]:
        for batch in tasks.slice_batches(batches):
            for page, *payloads in tasks.iter_rows(batch):
                yield page, strategy.keys(page, *map(_decode_int64, payloads))

    def sample_keys(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for page, keys in iter_page_keys(batches):
            yield [
                as_lists(
                    keys[
                        np.random.default_rng(page).random(len(keys)) < sample_fraction
                    ]
                )
            ]

    sampled_keys = (
        tasks.map_partitions(pages, sample_keys, "key array<long>")
        .toArrow()["key"]
        .combine_chunks()
    )
    sample = (
        as_matrix(sampled_keys)
        if len(sampled_keys)
        else np.zeros((0, _SuffixSort.HEAD + 1), np.int64)
    )
    splitter_indices = strategy.in_order(sample)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]
    splitters = spark.sparkContext.broadcast(sample[splitter_indices])

    def partition_keys(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for page, keys in iter_page_keys(batches):
            yield _pack_shuffle_blocks(
                page, *strategy.dealt(page, keys, splitters.value)
            )

    def rank_bucket(
        bucket: int, sources: np.ndarray, keys: np.ndarray
    ) -> tasks.Columns:
        return _pack_shuffle_blocks(
            bucket,
            sources,
            np.column_stack([keys[:, -1], strategy.ranks(bucket, keys)]),
        )

    def assemble_ranks(
        page: int, _: np.ndarray, indexed_ranks: np.ndarray
    ) -> tasks.Columns:
        ranks = np.zeros(indexed_ranks[:, 0].max() + 1, np.int64)
        ranks[indexed_ranks[:, 0]] = indexed_ranks[:, 1]
        return [page], [ranks.tobytes()]

    rank_blocks = _shuffle_and_apply(
        tasks.map_partitions(pages, partition_keys, SHUFFLE_BLOCK_SCHEMA),
        strategy.width,
        rank_bucket,
        SHUFFLE_BLOCK_SCHEMA,
    )
    return materialize(
        _shuffle_and_apply(rank_blocks, 2, assemble_ranks, "page long, ranks binary")
    )


def _compute_page_ranks(pages: DataFrame, size: int, depth: int) -> DataFrame:
    """Recursively compute the suffix ``ranks`` for each ``page`` of ``symbols``."""
    if depth <= 1:
        return pages.toDF("page", "ranks")
    sample_size = ceil(2 * size / 3)
    reduced_pages = _sample_sort(pages, sample_size, _TripleSort()).toDF(
        "page", "symbols"
    )
    sample_ranks = _compute_page_ranks(reduced_pages, sample_size, ceil(depth / 3))
    return _sample_sort(
        pages.join(sample_ranks.hint("merge"), "page"), size, _SuffixSort(depth)
    )


def _pack_pages(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Pack sequences into pages ending in three zeros, so each recursion level has all residues."""
    for batch in tasks.slice_batches(batches, PAGE_SYMBOLS):
        lengths = pc.list_value_length(batch["symbols"]).to_numpy()
        symbols = np.insert(
            batch["symbols"].flatten().to_numpy(), np.cumsum(lengths), 0
        )
        yield [batch["sequence"].to_numpy()], [lengths], [
            np.pad(symbols, (0, 2)).tobytes()
        ]


def _unpack_pages(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        for sequences, lengths, content in tasks.iter_rows(batch):
            ends = np.cumsum(lengths, dtype=np.int32)
            ranks = np.delete(_decode_int64(content)[:-2], ends + np.arange(len(ends)))
            yield sequences, pa.ListArray.from_arrays(np.insert(ends, 0, 0), ranks)


def _compute_sequence_ranks(sequences: DataFrame, size: int, depth: int) -> DataFrame:
    schema = "sequences array<long>, lengths array<int>, symbols binary"
    pages = tasks.map_partitions(
        sequences.select("sequence", "symbols"), _pack_pages, schema
    )
    pages = materialize(pages.withColumn("page", F.monotonically_increasing_id()))
    ranks = _compute_page_ranks(pages.select("page", "symbols"), size, max(depth, 2))
    ranked = pages.join(ranks.hint("merge"), "page").select(
        "sequences", "lengths", "ranks"
    )
    return tasks.map_partitions(
        ranked, _unpack_pages, "sequence long, ranks array<long>"
    )


def compute_suffix_ranks(sequences: DataFrame, size: int, depth: int) -> DataFrame:
    """Return the ``sequence``, position (``at``) and ``rank`` of each of about ``size`` suffixes.

    Ranks are not consecutive and order suffixes only by their first ``depth`` symbols. Ties are
    ordered arbitrarily, which limits the recursion to log3(depth) levels.
    """
    ranked = _compute_sequence_ranks(sequences, size, depth)
    return ranked.select("sequence", F.posexplode("ranks").alias("at", "rank"))


def with_ranks(sequences: DataFrame, size: int, depth: int) -> DataFrame:
    """Add a ``ranks`` array column containing the suffix ranks of each sequence."""
    return sequences.join(
        _compute_sequence_ranks(sequences, size, depth).hint("merge"), "sequence"
    )


def with_shared_lengths(ranked: DataFrame) -> DataFrame:
    """Add ``shared``: each suffix's longest common prefix (LCP) length with any other suffix.

    Besides ``ranks``, the input needs ``depths`` (the maximum number of symbols to compare at each
    position) and ``copies`` (the sequence's occurrence count). A suffix's longest match is adjacent
    in rank order. The first suffix of each bucket is replicated to the previous bucket so that
    matches across bucket boundaries are not missed.
    """
    position = F.col("at")
    bucket = F.shiftright("rank", POSITION_BITS)
    suffixes = ranked.select("*", F.posexplode("ranks").alias("at", "rank")).select(
        *("rank", "sequence", "at", "copies"),
        F.slice("symbols", position + 1, F.col("depths")[position]).alias("prefix"),
    )
    target_buckets = F.sequence(
        bucket - (F.col("rank") % 2**POSITION_BITS == 1).cast("int"), bucket
    )
    window_spec = Window.partitionBy("bucket").orderBy("rank")
    with_neighbours = suffixes.withColumn(
        "bucket", F.explode(target_buckets)
    ).withColumns(
        {
            "before": F.lag("prefix").over(window_spec),
            "after": F.lead("prefix").over(window_spec),
        }
    )

    def compute_lcp(neighbour_col: str) -> Column:
        matches = F.zip_with(
            "prefix", neighbour_col, lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(matches, False), False).cast("int") - 1

    neighbour_lcp = F.greatest(compute_lcp("before"), compute_lcp("after"), F.lit(0))
    has_duplicate = F.expr("copies > 1 OR prefix = before OR prefix = after")
    length = (
        F.when(has_duplicate, F.size("prefix")).otherwise(neighbour_lcp).alias("length")
    )
    by_sequence = with_neighbours.select("sequence", "at", length).repartition(
        "sequence"
    )
    max_lengths = by_sequence.groupBy("sequence", "at").agg(
        F.max("length").alias("length")
    )
    ordered_lengths = F.sort_array(F.collect_list(F.struct("at", "length")))["length"]
    return ranked.join(
        max_lengths.groupBy("sequence").agg(ordered_lengths.alias("shared")), "sequence"
    )

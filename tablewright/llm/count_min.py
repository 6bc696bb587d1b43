"""A count-min sketch for identifying singletons: 128-bit digests that occur only once.

Each digest increments one counter per sketch row, and its estimate is the minimum of those
counters. The sketch never underestimates, so an estimate of one proves that a counted digest is
unique (Cormode and Muthukrishnan, "An improved data stream summary", 2005). Counters saturate at
two, which is enough to distinguish singletons from duplicates.

The sketch grows with the input, so it is sharded and each task holds one shard at a time. An update
is four bytes sent to one shard, and a frequent digest emits only two updates per million digests
read. The shards are then merged into a summary of bounded size: a narrower sketch in which only the
counters of digests with an estimate of two exceed one. The summary never underestimates either, and
its fill rate depends almost entirely on the number of duplicated digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.session import shuffle_partitions

# One odd hash multiplier per sketch row, taken from the SplitMix64 generator.
MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
SKETCH_DEPTH = len(MULTIPLIERS)

# A full shard takes 48 MiB and overestimates about one singleton in 5,000.
SHARD_DIGESTS = 2**20
COUNTERS_PER_DIGEST = 16
DIGEST_BATCH_SIZE = 2**20

# The summary identifies 99% of singletons even if every other digest occurs exactly twice.
SUMMARY_COUNTERS_PER_DIGEST = 2
MIN_SUMMARY_WIDTH = 256
# Size of the bitmaps built by Spark's bitmap_construct_agg.
BLOCK_BITS = 2**15


def _compute_addresses(digests: pa.Array, shards: int) -> np.ndarray:
    """Pack each digest's shard id (high 32 bits) and counter hash (low 32 bits) into an address."""
    fixed = digests.cast(pa.binary(16))
    halves = np.frombuffer(
        fixed.buffers()[1], np.uint64, 2 * len(fixed), 16 * fixed.offset
    )
    return (halves[::2] % shards) << 32 | halves[1::2] >> 32


def _places(addresses: np.ndarray, width: int) -> np.ndarray:
    """Return each address's flat counter index for every row of ``width`` counters."""
    column_indices = (MULTIPLIERS[:, None] * addresses >> 32) % width
    return column_indices.astype(np.int64) + width * np.arange(SKETCH_DEPTH)[:, None]


class Shard:
    """One shard of the sketch, with ``width`` counters per row."""

    def __init__(self, width: int):
        self._width = width
        self._counters = np.zeros(SKETCH_DEPTH * width, np.uint8)

    def add(self, addresses: np.ndarray) -> np.ndarray:
        """Increment the counters for each address and return the updated estimates."""
        indices = _places(addresses, self._width)
        unique_indices, counts = np.unique(indices, return_counts=True)
        self._counters[unique_indices] = np.minimum(
            self._counters[unique_indices] + counts, 2
        )
        return self._counters[indices].min(axis=0)


class Summary(NamedTuple):
    """All ``shards`` merged into rows of ``width`` bits, where a set bit means a count of two."""

    shards: int
    width: int
    bits: np.ndarray

    def estimate(self, digests: pa.Array) -> np.ndarray:
        """Return an estimate of 1 or 2 for each counted digest, where 2 means two or more."""
        indices = _places(_compute_addresses(digests, self.shards), self.width)
        return 1 + (self.bits[indices // 8] >> indices % 8 & 1).min(axis=0)


def _pack_updates(addresses: np.ndarray) -> tasks.Columns:
    """Pack updates by shard, keeping at most two per address because counters saturate at two."""
    addresses = np.sort(addresses)
    addresses = np.append(addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]])
    shards, starts = np.unique(addresses >> 32, return_index=True)
    updates = np.split(addresses.astype(np.uint32), starts[1:])
    return shards.astype(np.int64), [
        shard_updates.tobytes() for shard_updates in updates
    ]


def _generate_updates(shards: int, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    pending = []
    for batch in filter(len, batches):
        pending.append(_compute_addresses(batch[0], shards))
        if sum(map(len, pending)) >= DIGEST_BATCH_SIZE:
            yield _pack_updates(np.concatenate(pending))
            pending = []
    if pending:
        yield _pack_updates(np.concatenate(pending))


def _fold_shards(
    width: int, summary_width: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Apply each shard's updates in a streaming pass and yield the summary bits to set."""
    rows = (row for batch in batches for row in tasks.iter_rows(batch))
    for shard_id, shard_rows in groupby(rows, lambda row: row[0]):
        shard = Shard(width)
        for chunk in batched(shard_rows, 4096):
            updates = np.frombuffer(b"".join(packed for _, packed in chunk), np.uint32)
            addresses = shard_id << 32 | updates.astype(np.uint64)
            duplicates = addresses[shard.add(addresses) > 1]
            yield np.divmod(np.unique(_places(duplicates, summary_width)), BLOCK_BITS)


def build_summary(digests: DataFrame, count: int, most_bytes: int) -> Summary:
    """Sketch a column of ``count`` digests into a summary of roughly ``most_bytes`` or less.

    Allow three bytes for every two duplicated digests. A tighter budget detects fewer singletons.
    """
    shards = max(ceil(count / SHARD_DIGESTS), 1)
    target_width = SUMMARY_COUNTERS_PER_DIGEST * count
    width = max(min(target_width, 8 * most_bytes // SKETCH_DEPTH), MIN_SUMMARY_WIDTH)
    updates = tasks.map_partitions(
        digests, partial(_generate_updates, shards), "shard long, packed binary"
    )
    partitioned = updates.repartition(
        min(shards, shuffle_partitions(digests.sparkSession)), "shard"
    )
    fold_fn = partial(_fold_shards, COUNTERS_PER_DIGEST * (count // shards + 1), width)
    set_bits = tasks.map_partitions(
        partitioned.sortWithinPartitions("shard"), fold_fn, "block long, bit long"
    )
    # Repartition first: map-side aggregation would make every task shuffle a full summary.
    blocks = (
        set_bits.repartition("block")
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit"))
    )
    bits = np.zeros(
        (ceil(SKETCH_DEPTH * width / BLOCK_BITS), BLOCK_BITS // 8), np.uint8
    )
    for block, bitmap in blocks.collect():
        bits[block] = np.frombuffer(bitmap, np.uint8)
    return Summary(shards, width, bits.ravel())


def build_singleton_predicate(
    digests: DataFrame, count: int, most_bytes: int
) -> Callable[[Column], Column]:
    """Build a shuffle-free predicate that is true only for digests occurring once in the column."""
    broadcast_summary = digests.sparkSession.sparkContext.broadcast(
        build_summary(digests, count, most_bytes)
    )

    @F.arrow_udf("boolean")
    def is_singleton(values: pa.Array) -> pa.Array:
        return pa.array(broadcast_summary.value.estimate(values) == 1)

    return is_singleton

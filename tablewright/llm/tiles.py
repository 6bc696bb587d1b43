"""Partition buckets into bounded tiles for all-pairs comparison, even when buckets are skewed.

Oversized buckets are split into chunks. Each chunk and each pair of chunks forms a tile, so any two
members of a bucket are compared in exactly one tile of bounded size. A tile emits a spanning forest
of its matching pairs, so it never outputs more rows than it receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.session import shuffle_partitions
from tablewright.sources.scratch import materialize
from tablewright.tasks import Batches

TILE_KEY = ("bucket", "first_chunk", "second_chunk")


def in_tiles(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Distribute rows with a ``bucket`` and a distinct ``node`` into partitions sorted by tile."""
    return partition_by_tile(dealt(members, chunk_rows))


def dealt(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Replicate each bucket member once per tile it belongs to.

    ``side`` is 0 in a single-chunk tile, whose members are compared with each other. In a
    two-chunk tile, members with side -1 are compared with members with side 1.
    """
    skewed_buckets = (
        members.groupBy("bucket").count().filter(F.col("count") > chunk_rows)
    )
    num_chunks = F.coalesce(F.ceil(F.col("count") / chunk_rows), F.lit(1))
    chunked = lookup(members, materialize(skewed_buckets), ["bucket"], "left").select(
        *members.columns,
        F.pmod(F.xxhash64("node"), num_chunks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("other"),
    )
    return chunked.select(
        *members.columns,
        F.least("own", "other").alias("first_chunk"),
        F.greatest("own", "other").alias("second_chunk"),
        F.sign(F.col("own") - F.col("other")).cast("int").alias("side"),
    )


def partition_by_tile(tiled: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Rows must already have a tile key and ``side``."""
    # Comparison is CPU-heavy relative to data size, so set the count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(tiled.sparkSession)
    return tiled.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "side", "node"
    )


def iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles, each with its tile start offsets and final end offset."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in TILE_KEY])
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to the union-find forest ``roots`` in place, keeping all paths fully compressed."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents

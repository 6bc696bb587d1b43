"""Cluster near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints are deduplicated first. The bits are then split into more bands than the Hamming
radius, so any two fingerprints within the radius match on some combination of bands and share a
bucket. Candidates in each bucket are compared with bit-sliced operations. There are no false
negatives, and candidate pairs are never shuffled.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
is treated as a single shingle. A text with no words, including a null text, has fingerprint zero
and is matched like any other. Every input row gets a result. A component id is null only if all
ids in the component are null. Texts are never truncated, other columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright import tasks
from tablewright.functions.numbers import number_array
from tablewright.llm import corpus, tiles
from tablewright.llm.bit_slices import BITS, find_pairs_within_radius
from tablewright.operators.graph import connected_components_from_edges
from tablewright.operators.joins import lookup, with_group_totals
from tablewright.sources.scratch import materialize, materialize_with_metrics

SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def bucket_masks(num_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return signed 64-bit masks such that fingerprints within the radius match under at least one.

    Larger inputs get more and wider masks, to keep the mean bucket size within ``bucket_rows``
    (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
    """
    num_bands = radius + 1
    while num_bands < BITS and num_fingerprints > bucket_rows * 2 ** (
        BITS * (num_bands - radius) / num_bands
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, BITS, num_bands))
        for band in range(num_bands)
    ]
    masks = [sum(selected) for selected in combinations(band_masks, num_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(
    radius: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for rows, bounds in tiles.iter_complete_tiles(batches):
        nodes = rows["node"].to_numpy()
        sides = rows["side"].to_numpy()
        sizes = np.diff(bounds)
        positions = np.arange(len(rows))
        ends = np.repeat(bounds[1:], sizes)
        right_starts = ends - np.repeat(np.add.reduceat(sides > 0, bounds[:-1]), sizes)
        starts = np.select([sides == 0, sides < 0], [positions + 1, right_starts], ends)
        roots = positions.copy()
        for left, right in find_pairs_within_radius(
            nodes.view(np.uint64), starts, ends, radius
        ):
            tiles.union_trees(roots, left, right)
        has_parent = roots != positions
        yield nodes[has_parent], nodes[roots[has_parent]]


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, chunk_rows: int
) -> DataFrame:
    """Return each row's ``row_key``, fingerprint (``node``) and component label (``leader``)."""
    if not (shingle_words > 0 and 0 <= radius < BITS):
        raise ValueError("a shingle needs a word, and the radius must be from 0 to 63")
    fingerprints, metrics = materialize_with_metrics(
        tasks.map_rows(
            docs.select(corpus.row_key(), corpus.utf8()),
            lambda key, text: (key, fingerprint(text, shingle_words)),
            f"{corpus.ROW_KEY}, node long",
        ),
        size=F.count("*"),
    )
    masks = number_array(bucket_masks(metrics["size"], radius, chunk_rows), "long")
    node_masks = (
        fingerprints.select("node")
        .distinct()
        .select("node", F.explode(masks).alias("mask"))
    )
    bucket = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket")
    tiled = tiles.in_tiles(node_masks.select("node", bucket), chunk_rows)
    edges = tasks.map_partitions(
        tiled, partial(_build_spanning_forest, radius), "node long, other long"
    )
    labeled = lookup(
        fingerprints,
        materialize(connected_components_from_edges(edges)),
        ["node"],
        "left",
    )
    return labeled.withColumn("leader", F.coalesce("leader", "node"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, chunk_rows: int = 8192
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the minimum id in the connected component. ``chunk_rows`` affects only task size.
    """
    components = _assign_components(docs, shingle_words, radius, chunk_rows)
    labeled = with_group_totals(
        components, ["leader"], component_id=F.min("row_key.doc_id")
    )
    return labeled.select(
        "row_key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def deduplicate_documents(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, chunk_rows: int = 8192
) -> DataFrame:
    """Keep one row with the minimum id per near-duplicate cluster, preserving all columns."""
    components = _assign_components(docs, shingle_words, radius, chunk_rows)
    key_counts = materialize(components.groupBy("leader", "row_key").count())
    canonical_key = F.min_by("row_key", F.struct(F.isnull("row_key.doc_id"), "row_key"))
    with_canonical = with_group_totals(key_counts, ["leader"], keeper=canonical_key)
    duplicates, metrics = materialize_with_metrics(
        with_canonical.filter("row_key != keeper OR count > 1").selectExpr(
            "row_key", "row_key = keeper AS one_stays"
        ),
        repeated=F.count_if("one_stays"),
    )
    flagged = corpus.join_findings(docs, duplicates)
    deduplicated = flagged.filter("one_stays IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("one_stays").dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")

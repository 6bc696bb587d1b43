"""Link near-duplicate embeddings by cosine similarity, using LSH collision counting.

Vectors are projected onto many random directions and sorted along each. Two vectors collide on a
projection if one falls in the window centred on the other. Cosine similarity is computed only for
pairs with enough collisions (Huang et al., "Query-aware locality-sensitive hashing", 2015).

A window covers a fixed fraction of all vectors, so counting over the whole table would be
quadratic. Collisions are instead counted within cells (LSH buckets) defined by random hyperplanes,
repeated over several layouts (hash tables). Embeddings often share a common direction, which would
skew them into a few cells, so the centre and number of hyperplanes are fitted on a bounded sample.
The number of layouts and the collision threshold are then derived from the target recall. The
record shuffled for each layout has a fixed size, regardless of vector length or layout count. Full
vectors are sent only to cells where they have a candidate, and pairs are never shuffled.

Identical vectors are deduplicated first. Vectors that are null, empty or zero, or contain a null or
non-finite value, are never linked, nor are vectors of different lengths. Duplicate rows still count
as separate vectors. A component id is null only if all ids in the component are null. The threshold
is inclusive, other columns are ignored, and empty input produces no rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate, pairwise
from math import acos, ceil, comb, erf, pi, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm import tiles
from tablewright.llm.vectors import as_lists, as_matrix
from tablewright.operators.graph import connected_components_from_edges
from tablewright.operators.joins import lookup, with_group_totals
from tablewright.operators.sieve import build_bitmap_predicate
from tablewright.sources.scratch import materialize

NUM_PROJECTIONS = 32
# Window half-width, in standard deviations of the projected gap between vectors at the threshold.
WINDOW_DEVIATIONS = 1.5
# Projections are standard normal, so this step lets a byte cover +/- 4 standard deviations.
MIN_QUANTIZATION_STEP = 1 / 32
MAX_BATCH_ELEMENTS = 2**20
# Sized so that a batch's counters stay in the CPU cache while accumulating over all projections.
QUERY_BATCH_SIZE = 256

# A cell id uses one bit per hyperplane.
MAX_HYPERPLANES = 62
# Candidate hyperplane centres, as fractions of the distance from the origin to the sample mean.
CENTRING_FACTORS = (0, 0.5, 0.75, 0.9, 1)
# Collision counting skips pairs that shared a cell in any of this many preceding layouts.
RECENT_LAYOUTS = 4
# Verification costs more per pair than counting, so its tiles are narrower by this factor.
VERIFICATION_SPLIT_FACTOR = 8

Pairs = tuple[np.ndarray, np.ndarray]


class HyperplaneConfig(NamedTuple):
    """LSH settings: ``layouts`` sets of ``hyperplanes`` random hyperplanes through ``centre``.

    The origin is used instead for vectors whose length differs from the centre's.
    """

    centre: tuple[float, ...]
    hyperplanes: int
    layouts: int

    @classmethod
    def fitted(
        cls, sample: np.ndarray, threshold: float, miss_rate: float, cells: float
    ) -> HyperplaneConfig:
        """Fit the lowest-cost configuration to a sample of unit vectors.

        Each layout separates dissimilar pairs as well as ``cells`` equally sized cells would, while
        at most a fraction ``miss_rate`` of the pairs at the threshold is separated in every layout.
        """
        is_dissimilar = np.triu(sample @ sample.T < threshold)
        options = []
        for centring in CENTRING_FACTORS if is_dissimilar.any() else [0]:
            centre = centring * sample.mean(axis=0)
            radii = np.linalg.norm(sample - centre, axis=1).clip(1e-9)
            directions = (sample - centre) / radii[:, None]
            cosines = (
                (directions @ directions.T)[is_dissimilar]
                if is_dissimilar.any()
                else np.zeros(1)
            )
            same_side_probs = 1 - np.arccos(cosines.clip(-1, 1)) / pi
            for hyperplanes in range(1, MAX_HYPERPLANES + 1):
                if (load_factor := cells * np.mean(same_side_probs**hyperplanes)) <= 1:
                    break

            # Maximum angle between a vector and any of its neighbours, measured from the centre.
            sines = sqrt(2 - 2 * threshold) / radii if centring else np.zeros(1)
            if sines.max() < 1:
                max_angles = np.arcsin(sines).clip(acos(threshold))
                miss_probs = 1 - (1 - max_angles / pi) ** hyperplanes
                layouts = bisect_left(
                    range(2**62), -miss_rate, key=lambda n: -np.mean(miss_probs**n)
                )
                options.append(
                    (
                        layouts * (1 + load_factor),
                        cls(tuple(centre), hyperplanes, layouts),
                    )
                )
        return min(options)[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector in each layout."""
        count, length = vectors.shape
        centred = _normalize(vectors) - (
            self.centre if len(self.centre) == length else 0
        )
        projections = centred @ _random_directions(
            length, self.layouts * self.hyperplanes, seed=1
        )
        return (projections.reshape(count, self.layouts, -1) > 0) @ (
            1 << np.arange(self.hyperplanes)
        )


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters that find a pair at the ``threshold`` with a known probability.

    Projections are quantized by rounding down to whole steps, and ``half_window`` is measured in
    steps. Quantization may add collisions but never drops one.
    """

    threshold: float
    cuts: HyperplaneConfig
    step: float
    half_window: int
    collisions: int

    @classmethod
    def calibrated(
        cls,
        threshold: float,
        recall: float,
        cells: float,
        sample: np.ndarray | None = None,
    ) -> SearchConfig:
        """Calibrate for ``recall``, splitting misses evenly between bucketing and counting."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        miss_rate = (1 - recall) / 2
        hit_prob = erf(WINDOW_DEVIATIONS / sqrt(2))
        pmf = (
            comb(NUM_PROJECTIONS, n)
            * hit_prob**n
            * (1 - hit_prob) ** (NUM_PROJECTIONS - n)
            for n in range(NUM_PROJECTIONS)
        )
        window_radius = WINDOW_DEVIATIONS * sqrt(2 - 2 * threshold)
        half_window = max(int(window_radius / MIN_QUANTIZATION_STEP), 1)
        return cls(
            threshold,
            HyperplaneConfig.fitted(
                np.eye(1) if sample is None else sample, threshold, miss_rate, cells
            ),
            step=max(window_radius / half_window, MIN_QUANTIZATION_STEP),
            half_window=half_window,
            collisions=sum(
                cumulative_prob <= miss_rate for cumulative_prob in accumulate(pmf)
            ),
        )


@lru_cache(maxsize=8)
def _random_directions(length: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).standard_normal((length, count))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale(embeddings: pa.ListArray) -> np.ndarray:
    """Convert vectors to doubles and scale each by a power of two so squaring cannot overflow."""
    vectors = as_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def project(search: SearchConfig, vectors: np.ndarray) -> np.ndarray:
    """Return the quantized random projections of the normalized vectors."""
    projections = _normalize(vectors) @ _random_directions(
        vectors.shape[1], NUM_PROJECTIONS, seed=2
    )
    return np.floor(projections / search.step).clip(-128, 127).astype(np.int8)


def _compute_sketches(
    search: SearchConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each row's id, digest, vector length, cell ids and projections."""
    for batch in tasks.slice_batches(batches):
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.filter(lengths == length)
            vectors = _rescale(rows["embedding"])
            sketch = map(
                as_lists, (search.cuts.cells(vectors), project(search, vectors))
            )
            yield rows["vec_id"], rows["digest"], np.full(len(rows), length), *sketch


def _windows(
    queries: np.ndarray, values: np.ndarray, half_window: float
) -> tuple[np.ndarray, ...]:
    """Return one projection's distinct window masks over ``values`` and each query's mask index."""
    centres, window_ids = np.unique(queries, return_inverse=True)
    order = np.argsort(values, kind="stable")
    rank_type = np.min_scalar_type(len(values))
    ranks = np.empty(len(values), rank_type)
    ranks[order] = np.arange(len(values))
    starts = np.searchsorted(values, centres - half_window, "left", order).astype(
        rank_type
    )
    ends = np.searchsorted(values, centres + half_window, "right", order).astype(
        rank_type
    )
    # Unsigned subtraction wraps for ranks before the window, so one comparison checks both bounds.
    return (ranks - starts[:, None] < (ends - starts)[:, None]).view(
        np.uint8
    ), window_ids


def count_collisions(
    queries: np.ndarray, targets: np.ndarray | None, half_window: float
) -> np.ndarray:
    """Count the projections on which each target falls within each query's window.

    If ``targets`` is None, the queries are compared with each other, and only the counts above the
    diagonal are complete.
    """
    others = queries if targets is None else targets
    windows = [
        _windows(*projection, half_window) for projection in zip(queries.T, others.T)
    ]
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_slice = slice(start, start + QUERY_BATCH_SIZE)
        target_start = start if targets is None else 0
        block = counts[query_slice, target_start:].copy()
        for masks, window_ids in windows:
            block += masks[window_ids[query_slice], target_start:]
        counts[query_slice, target_start:] = block
    return counts


def _find_candidate_pairs(
    search: SearchConfig,
    tile: pa.RecordBatch,
    earlier_cells: np.ndarray,
    batch_size: int,
) -> Iterator[Pairs]:
    """Yield pairs that meet the collision threshold and share none of their ``earlier_cells``."""
    projections = as_matrix(tile["projections"]).astype(np.int16)
    sides = tile["side"].to_numpy()
    queries = np.flatnonzero(sides <= 0)
    targets = np.flatnonzero(sides >= 0)
    target_projections = projections[targets] if sides.any() else None
    counts = count_collisions(
        projections[queries], target_projections, search.half_window
    )
    candidates = np.flatnonzero(counts >= search.collisions)
    for start in range(0, len(candidates), batch_size):
        rows, columns = np.divmod(candidates[start : start + batch_size], len(targets))
        left, right = queries[rows], targets[columns]
        left, right = left[left < right], right[left < right]
        for cells in earlier_cells.T:
            is_new_pair = cells[left] != cells[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        yield left, right


def _suspects(search: SearchConfig, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Yield the node, layout and bucket of each row that has a candidate in its tile."""
    for rows, bounds in tiles.iter_complete_tiles(batches):
        has_candidate = np.zeros(len(rows), bool)
        for start, end in pairwise(bounds):
            if end - start > 1:
                tile = rows[start:end]
                recent_cells = as_matrix(tile["recent_cells"])
                for left, right in _find_candidate_pairs(
                    search, tile, recent_cells, MAX_BATCH_ELEMENTS
                ):
                    has_candidate[start + left] = has_candidate[start + right] = True
        yield rows.select(["node", "layout", "bucket"]).filter(has_candidate).columns


def _find_similar_pairs(search: SearchConfig, tile: pa.RecordBatch) -> Iterator[Pairs]:
    """Yield candidate pairs that meet the cosine threshold and share no cell in earlier layouts."""
    vectors = _rescale(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = ceil(MAX_BATCH_ELEMENTS / vectors.shape[1])
    earlier_cells = search.cuts.cells(vectors)[:, : tile["layout"][0].as_py()]
    for left, right in _find_candidate_pairs(search, tile, earlier_cells, batch_size):
        dots = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_similar = dots / (norms[left] * norms[right]) >= search.threshold
        yield left[is_similar], right[is_similar]


def _build_spanning_forest(
    search: SearchConfig, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each tile's linked nodes with their union-find root and number of linked rows."""
    for rows, bounds in tiles.iter_complete_tiles(batches):
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        roots = np.arange(len(rows))
        link_counts = np.zeros(len(rows), np.int64)
        for start, end in pairwise(bounds):
            for left, right in _find_similar_pairs(
                search, rows.slice(start, end - start)
            ):
                left, right = start + left, start + right
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                tiles.union_trees(roots, left, right)
        is_linked = link_counts > 0
        yield nodes[is_linked], nodes[roots[is_linked]], link_counts[is_linked]


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit digest of the vector, or null if the vector is invalid."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda x: x != 0)
    return F.when(
        is_valid, F.array(F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    )


def _deduplicate_vectors(valid_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Materialize one ``node`` per distinct vector, with its minimum id, ``copies`` and sketch."""
    sketches = tasks.map_partitions(
        valid_df,
        partial(_compute_sketches, search),
        "vec_id long, digest array<long>, length long, cells array<long>, projections array<byte>",
    )
    distinct = sketches.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        *(F.any_value(name).alias(name) for name in ("length", "cells", "projections")),
    )
    return materialize(distinct.withColumn("node", F.monotonically_increasing_id()))


def _sample_vectors(
    valid_df: DataFrame, count: int, sample_rows: int
) -> np.ndarray | None:
    """Sample up to ``sample_rows`` vectors of the most common length and normalize them."""
    sampled_df = valid_df.select("embedding").sample(
        sample_rows / max(count, sample_rows), seed=1
    )
    embeddings = sampled_df.limit(sample_rows).toArrow()["embedding"].combine_chunks()
    if not len(embeddings):
        return None
    lengths = pc.list_value_length(embeddings)
    return _normalize(
        _rescale(embeddings.filter(pc.equal(lengths, pc.mode(lengths)[0]["mode"])))
    )


def _find_candidate_placements(
    nodes: DataFrame, search: SearchConfig, chunk_rows: int
) -> DataFrame:
    """Count collisions in every layout and materialize the buckets where each node has a candidate."""
    layout = F.col("layout")
    lookback = F.least(layout, F.lit(RECENT_LAYOUTS))
    members = nodes.select("*", F.posexplode("cells").alias("layout", "cell")).select(
        "node",
        "layout",
        "projections",
        F.slice("cells", layout - lookback + 1, lookback).alias("recent_cells"),
        F.xxhash64("length", "layout", "cell").alias("bucket"),
    )
    tiled = tiles.in_tiles(members, chunk_rows)
    schema = "node long, layout int, bucket long"
    return materialize(
        tasks.map_partitions(tiled, partial(_suspects, search), schema).distinct()
    )


def _join_vectors(
    placements: DataFrame, nodes: DataFrame, valid_df: DataFrame
) -> DataFrame:
    """Join placements to their nodes and vectors, prefiltering to avoid shuffling other vectors."""
    candidate_nodes = materialize(
        nodes.drop("cells").join(placements, "node", "left_semi")
    )
    prefiltered = valid_df.filter(
        build_bitmap_predicate(candidate_nodes, F.col("digest"))
    )
    vectors = prefiltered.select("digest", "embedding").dropDuplicates(["digest"])
    joined = placements.join(candidate_nodes.join(vectors, "digest"), "node")
    return joined.select(*placements.columns, "copies", "projections", "embedding")


def _find_components(
    nodes: DataFrame, candidates: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector with links."""
    tiled = tiles.partition_by_tile(candidates)
    schema = "node long, other long, reached long"
    forest = materialize(
        tasks.map_partitions(tiled, partial(_build_spanning_forest, search), schema)
    )
    node_links = forest.groupBy("node").agg(F.sum("reached").alias("reached"))
    node_links = node_links.join(connected_components_from_edges(forest), "node")
    linked = nodes.join(node_links, "node", "left").select(
        "digest",
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("reached", F.lit(0))).alias("n_links"),
        F.coalesce("leader", "node").alias("leader"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    components = with_group_totals(linked, ["leader"], component_id=F.min("vec_id"))
    return components.select("digest", "n_links", "component_id")


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_rows: int = 1024,
    sample_rows: int = 1000,
) -> DataFrame:
    """Return each embedding's ``vec_id``, ``n_links`` and the minimum id in its connected component.

    Pairs with cosine similarity below ``threshold`` are never linked. Pairs at the threshold are
    linked with probability ``recall``, and more similar pairs with higher probability.
    ``cell_rows`` is the target cell size: larger cells mean more comparisons but less shuffling.
    The hyperplanes are fitted on at most ``sample_rows`` vectors, then all vectors are bucketed and
    compared.
    """
    vector = F.col("embedding")
    if embeddings.schema["embedding"].dataType.simpleString() != "array<float>":
        vector = vector.cast("array<double>")
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("embedding"),
        _vector_digest(vector).alias("digest"),
    )
    valid_df = df.filter("digest IS NOT NULL")
    count = df.count()
    sample = _sample_vectors(valid_df, count, sample_rows)
    chunk_rows = 2 * cell_rows
    search = SearchConfig.calibrated(threshold, recall, count / cell_rows, sample)
    nodes = _deduplicate_vectors(valid_df, search)
    placements = _find_candidate_placements(nodes, search, chunk_rows)
    candidates = _join_vectors(
        tiles.dealt(placements, ceil(chunk_rows / VERIFICATION_SPLIT_FACTOR)),
        nodes,
        valid_df,
    )
    return lookup(
        df, _find_components(nodes, candidates, search), ["digest"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )

"""K-means on quantized embeddings, with an incrementally updated distance matrix.

The squared distance is |x|^2 - 2 * dot(x, c) + |c|^2, where only the dot product depends on both
the vector and the centroid. Each vector is stored with its dot products. When the centroids move,
the dot products are updated using only the changed components, and each vector is reassigned to its
nearest centroid. Integer arithmetic keeps the updates free of rounding drift and makes the result
independent of partitioning.

Vectors are never shuffled. Each task emits one partial sum per cluster and component, so large
clusters cause no skew, and only the centroids are collected to the driver. The matrix is
checkpointed to shared storage to survive executor loss, and each checkpoint is deleted once the
next is written.

Vectors that are null, have the wrong length, or contain a null or non-finite value are dropped.
Quantized components are clamped so that distances fit in 64 bits; with the default settings, this
affects magnitudes above about three million. Duplicate rows and rows with null ids are treated as
separate vectors. Distance ties go to the lowest cluster index. Other columns are ignored, and empty
input produces no rows and no centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import inf, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright import tasks
from tablewright.llm.vectors import as_lists, as_matrix
from tablewright.sources.scratch import RollingCheckpoint

MATRIX_SCHEMA = "vec_id long, vector array<int>, norm long, dots array<long>, cluster int, distance long"
# Wide enough to sum 64-bit integers without overflow.
SUM_TYPE = "decimal(38, 0)"


class Clustering(NamedTuple):
    """K-means result: the ``centroids`` (one per array row) and the cluster assignments.

    ``members`` has ``vec_id``, the quantized ``vector``, its ``cluster`` and squared ``distance``.
    """

    centroids: np.ndarray
    members: DataFrame


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Return each valid embedding's ``vec_id`` and ``vector``, quantized as ``floor(scale * x)``."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < inf)
    limit = F.lit(float(isqrt((2**63 - 1) // dimensions) // 2))
    vector = F.transform(
        values, lambda x: F.floor(F.least(F.greatest(x * scale, -limit), limit))
    )
    return embeddings.filter((F.size(values) == dimensions) & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.cast("array<int>").alias("vector"),
    )


def init_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Select the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Null ids sort last."""
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sorted_df = vectors.withColumn("draw", sort_key).orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    return [row.vector for row in sorted_df.limit(clusters).collect()]


def update_dot_products(
    dots: np.ndarray, vectors: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Return the dot products after the centroids move, reading only the changed components."""
    dots = dots.copy()
    for cluster in np.flatnonzero(moves.any(axis=1)):
        changed = np.flatnonzero(moves[cluster])
        dots[:, cluster] += vectors[:, changed] @ moves[cluster, changed]
    return dots


def _assign_clusters(
    centroids: np.ndarray, batch: pa.RecordBatch, norms: np.ndarray, dots: np.ndarray
) -> tasks.Columns:
    distances = norms[:, None] - 2 * dots + (centroids * centroids).sum(axis=1)
    nearest = distances.argmin(axis=1), distances.min(axis=1)
    return batch["vec_id"], batch["vector"], norms, as_lists(dots), *nearest


def _init_matrix(
    centroids: np.ndarray, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    clusters, dimensions = centroids.shape
    for batch in tasks.slice_batches(
        batches, tasks.SLICE_SIZE * dimensions // (dimensions + clusters)
    ):
        vectors = as_matrix(batch["vector"]).astype(np.int64)
        yield _assign_clusters(
            centroids, batch, (vectors * vectors).sum(axis=1), vectors @ centroids.T
        )


def _update_matrix(
    centroids: np.ndarray, moves: np.ndarray, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        dots = update_dot_products(
            as_matrix(batch["dots"]), as_matrix(batch["vector"]), moves
        )
        yield _assign_clusters(centroids, batch, batch["norm"].to_numpy(), dots)


def _partial_sums(
    shape: tuple[int, int], batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    sums = np.zeros(shape, np.int64)
    sizes = np.zeros(shape[0], np.int64)
    for batch in tasks.slice_batches(batches):
        clusters = batch["cluster"].to_numpy()
        order = np.argsort(clusters)
        cluster_ids, starts, counts = np.unique(
            clusters[order], return_index=True, return_counts=True
        )
        sums[cluster_ids] += np.add.reduceat(
            as_matrix(batch["vector"])[order], starts, dtype=np.int64
        )
        sizes[cluster_ids] += counts
    non_empty = np.flatnonzero(sizes)
    yield non_empty, sizes[non_empty], as_lists(sums[non_empty])


def _compute_centroids(matrix: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return each cluster's mean, rounded down. Empty clusters keep their current centroid."""
    partials = tasks.map_partitions(
        matrix.select("cluster", "vector"),
        partial(_partial_sums, centroids.shape),
        "cluster int, size long, sums array<long>",
    )
    totals = (
        partials.select(
            "cluster", "size", F.posexplode("sums").alias("component", "total")
        )
        .groupBy("cluster", "component")
        .agg(F.sum(F.col("total").cast(SUM_TYPE)), F.sum("size"))
    )
    means = centroids.copy()
    for cluster, component, total, size in totals.collect():
        means[cluster, component] = int(total) // size
    return means


def k_means(
    embeddings: DataFrame,
    clusters: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding`` with up to ``iterations`` centroid updates.

    If there are fewer valid vectors than ``clusters``, each one seeds its own cluster. Stops early
    once the centroids converge.
    """
    vectors = quantize_embeddings(embeddings, dimensions, scale)
    centroids = np.array(init_centroids(vectors, clusters, seed), np.int64).reshape(
        -1, dimensions
    )
    checkpoint = RollingCheckpoint(embeddings.sparkSession)
    init_fn = partial(_init_matrix, centroids)
    matrix = checkpoint.store(tasks.map_partitions(vectors, init_fn, MATRIX_SCHEMA))
    for _ in range(iterations):
        moves = _compute_centroids(matrix, centroids) - centroids
        if not moves.any():
            break
        centroids = centroids + moves
        update_fn = partial(_update_matrix, centroids, moves)
        matrix = checkpoint.store(
            tasks.map_partitions(matrix, update_fn, MATRIX_SCHEMA)
        )
    return Clustering(centroids, matrix.drop("norm", "dots"))


def inertia_by_cluster(clustering: Clustering) -> list[int]:
    """Return the sum of squared distances within each cluster."""
    sums = clustering.members.groupBy("cluster").agg(
        F.sum(F.col("distance").cast(SUM_TYPE))
    )
    inertia = dict(sums.collect())
    return [
        int(inertia.get(cluster, 0)) for cluster in range(len(clustering.centroids))
    ]

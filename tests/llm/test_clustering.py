from collections import Counter
from math import inf, nan
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tablewright.llm import clustering, queries
from tests.comparison import assert_rows, recorded_writes, find_shuffles
from tests.llm import plain

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_reference_k_means(
    embeddings_df, rows, **options
) -> clustering.Clustering:
    result = clustering.k_means(embeddings_df, **options)
    centroids, assignments = plain.k_means(rows, **options)
    assert result.centroids.tolist() == centroids
    assert_rows(result.members.drop("vector"), assignments)
    return result


def test_incremental_dot_products_match_recomputation_and_read_only_changed_components():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-99, 99, (50, 12))
    centroids = rng.integers(-99, 99, (5, 12))
    deltas = np.zeros_like(centroids)
    deltas[1, [2, 7]], deltas[4, 7] = [3, -1], 10**6
    masked = np.where(deltas.any(axis=0), vectors, None)
    dot_products = clustering.update_dot_products(
        (vectors @ centroids.T).astype(object), masked, deltas
    )
    assert np.array_equal(dot_products, vectors @ (centroids + deltas).T)


@pytest.mark.parametrize("iterations", [0, 30])
def test_ties_duplicates_and_empty_clusters_match_reference(
    table, with_clashes, iterations
):
    grid = (np.random.default_rng(1).integers(-4, 4, (300, 3)) / 64).tolist()
    rows = [
        *enumerate(grid + [grid[0]] * 300, -50),
        (7, grid[1]),
        (7, grid[1]),
        (None, grid[2]),
    ]
    embeddings_df = with_clashes(table(rows, EMBEDDING_SCHEMA).repartition(5))
    options = {"clusters": 9, "iterations": iterations, "dimensions": 3}
    result = assert_matches_reference_k_means(embeddings_df, rows, **options)
    versions_dir = Path(urlparse(result.members.inputFiles()[0]).path).parents[2]
    assert len(list(versions_dir.iterdir())) == 1


def test_drops_invalid_vectors_and_seeds_one_cluster_per_vector_when_fewer_than_k(
    table,
):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [
        *enumerate(invalid),
        (None, [0.0, -0.0]),
        (20, [-1e-9, 2e6]),
        (21, [-2e6, 0.99]),
    ]
    result = assert_matches_reference_k_means(
        table(rows, EMBEDDING_SCHEMA), rows, dimensions=2
    )
    assert len(result.centroids) == 3 and result.centroids[-1].tolist() == [0, 0]


def test_large_components_saturate_and_inertia_is_null_on_overflow(
    spark, table, tmp_path
):
    vectors = np.random.default_rng(2).choice([-1e308, 1e308], (60, 64)).tolist()
    table(enumerate(vectors), EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = queries.embedding_clusters(spark, str(tmp_path)).collect()
    assert len(rows) == 60 and all(
        row.distance >= 0 and row.inertia is None for row in rows
    )


def test_empty_table_has_no_clusters(spark, table, tmp_path):
    table([], EMBEDDING_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).isEmpty()


def test_embedding_clusters_match_reference_without_shuffling_vectors(
    spark, medium_data, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    rows = (
        spark.read.parquet(f"{medium_data}/embeddings.parquet").drop("label").collect()
    )
    centroids, assignments = plain.k_means(rows)
    inertias = Counter()
    digests = [plain.digest(",".join(map(str, row))) for row in centroids]
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    with recorded_writes() as writes:
        result = queries.embedding_clusters(spark, medium_data)
    assert_rows(
        result,
        [
            (*row, inertias[row[1]], inertias.total(), digests[row[1]])
            for row in assignments
        ],
    )
    assert dict(result.dtypes)["cluster"] == "int"
    assert len(writes) == 4 and not find_shuffles("vector", [*writes, result])

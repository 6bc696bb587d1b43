from math import inf, nan, sqrt
from unittest import mock

import numpy as np
import pytest

from tablewright.llm import embedding_dedup, queries, tiles
from tests.comparison import assert_rows, recorded_writes, find_shuffles
from tests.llm import plain

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicate_groups(ids: list, vectors: np.ndarray) -> list[tuple]:
    is_similar = unit(vectors) @ unit(vectors).T >= 0.95
    groups = plain.label_connected_components(ids, np.argwhere(is_similar).tolist())
    return list(zip(ids, (is_similar.sum(axis=1) - 1).tolist(), groups))


@pytest.mark.parametrize("size", [0, 255, 256, 300])
def test_sorted_window_collision_counts_match_brute_force(size):
    rng = np.random.default_rng(size)
    queries = rng.normal(size=(40, 9))
    targets = rng.normal(size=(size, 9))
    for width in (0.5, 100):
        expected = (np.abs(queries[:, None] - targets) <= width).sum(axis=2)
        assert np.array_equal(
            embedding_dedup.count_collisions(queries, targets, width), expected
        )


@pytest.mark.parametrize("size", [1, 256, 700])
def test_self_join_collision_counts_match_in_upper_triangle(size):
    projections = np.random.default_rng(size).integers(-40, 40, size=(size, 9))
    expected = (np.abs(projections[:, None] - projections) <= 15).sum(axis=2)
    assert np.array_equal(
        embedding_dedup.count_collisions(projections, projections, 15), expected
    )
    counts = embedding_dedup.count_collisions(projections, None, 15)
    assert np.array_equal(np.triu(counts), np.triu(expected))


@pytest.mark.parametrize("threshold", [0.1, 0.95, 0.99999])
def test_byte_quantization_preserves_collisions(threshold):
    config = embedding_dedup.SearchConfig.calibrated(threshold, recall=0.9, cells=2)
    directions = embedding_dedup._random_directions(
        64, embedding_dedup.NUM_PROJECTIONS, seed=2
    )
    # Include vectors parallel to the projection directions: their projections exceed the byte range.
    vectors = np.vstack(
        [np.random.default_rng(0).normal(size=(300, 64)), directions.T, -directions.T]
    )
    exact = unit(vectors) @ directions
    quantized = embedding_dedup.project(config, vectors).astype(int)
    radius = embedding_dedup.WINDOW_DEVIATIONS * sqrt(2 - 2 * threshold)
    collision_mask = np.abs(exact[:, None] - exact) <= radius
    assert (
        np.abs(quantized[:, None] - quantized)[collision_mask] <= config.half_window
    ).all()


def test_vectors_are_shuffled_only_to_verify_candidates(table, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    vectors = np.random.default_rng(0).normal(size=(50, 64))
    with recorded_writes() as writes:
        result = embedding_dedup.near_duplicates(
            table(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
        )
    shuffles = find_shuffles("embedding", [*writes, result])
    assert shuffles and all("getbit(" in shuffle.toString() for shuffle in shuffles)
    assert_rows(result, [(vec_id, 0, vec_id) for vec_id in range(50)])


def test_near_duplicates_in_dense_clusters_match_brute_force(table, with_clashes):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 32))[[0] * 200 + [*range(60)] * 5]
    vectors = (centroids + rng.normal(size=centroids.shape) / 4.5) * rng.uniform(
        1, 9, (500, 1)
    )
    vectors = np.vstack([vectors, vectors[[3] * 100 + [450]]])
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = with_clashes(table(zip(ids, vectors.tolist()), EMBEDDING_SCHEMA))
    result = embedding_dedup.near_duplicates(
        embeddings_df, recall=1 - 1e-9, cell_rows=30
    )
    assert_rows(result, brute_force_duplicate_groups(ids, vectors))


def make_anisotropic_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float
) -> np.ndarray:
    """Generate unit vectors biased toward one direction, like many models' embeddings."""
    noise = sqrt(1 - mean_cosine) * unit(rng.normal(size=(count, 64)))
    return unit(sqrt(mean_cosine / 64) + noise)


@pytest.mark.parametrize("mean_cosine", [0, 0.5, 0.75])
def test_anisotropic_vectors_do_not_skew_cell_sizes(mean_cosine):
    vectors = make_anisotropic_vectors(np.random.default_rng(0), 40_000, mean_cosine)
    partitioner = embedding_dedup.SearchConfig.calibrated(
        0.95, 0.999, cells=2000, sample=vectors[:1000]
    ).cuts
    cell_sizes = [
        np.unique(cells, return_counts=True)[1]
        for cells in partitioner.cells(vectors).T
    ]
    collision_rates = [
        (sizes * (sizes - 1)).sum() / len(vectors) ** 2 for sizes in cell_sizes
    ]
    assert np.mean(collision_rates) < 2 / 2000 and sum(collision_rates) < 0.1


def test_shuffled_row_size_does_not_grow_with_layout_count(table):
    embeddings_df = table(
        enumerate(np.random.default_rng(0).normal(size=(200, 16)).tolist()),
        EMBEDDING_SCHEMA,
    )
    with mock.patch.object(tiles, "in_tiles", wraps=tiles.in_tiles) as in_tiles_spy:
        embedding_dedup.near_duplicates(embeddings_df, recall=1 - 1e-9, cell_rows=9)
    members_df, _ = in_tiles_spy.call_args.args
    max_layout, max_recent_cells = members_df.selectExpr(
        "max(layout)", "max(size(recent_cells))"
    ).first()
    assert max_layout > 20 and max_recent_cells == embedding_dedup.RECENT_LAYOUTS
    assert members_df.columns == [
        "node",
        "layout",
        "projections",
        "recent_cells",
        "bucket",
    ]


@pytest.mark.parametrize("mean_cosine", [0, 0.75])
def test_meets_target_recall_at_threshold_without_false_positives(table, mean_cosine):
    rng = np.random.default_rng(1)
    base = make_anisotropic_vectors(rng, 3000, mean_cosine)
    noise = rng.normal(size=(3000, 64))
    orthogonal = unit(noise - base * (noise * base).sum(axis=1, keepdims=True))
    cosines = np.repeat([0.95 + 1e-9, 0.95 - 1e-9], [2500, 500])[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    embeddings_df = table(enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result = embedding_dedup.near_duplicates(embeddings_df, recall=0.95, cell_rows=100)
    link_counts = [row.n_links for row in sorted(result.collect())]
    assert np.mean(link_counts[:2500]) >= 0.95 and not any(link_counts[2500:3000])


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0], 5, 20),
        (20, [1.0, 0.0], 5, 20),
        (21, [1.0, -0.0], 5, 20),
        (22, [1e300, 1e290], 5, 20),
        (23, [1e-300, 0.0], 5, 20),
        (None, [2.0, 0.1], 5, 20),
        (24, [1.0], 0, 24),
        (25, [1.0, 0.0, 0.0], 0, 25),
        (26, [-1.0, 0.0], 0, 26),
        (None, [sqrt(0.5), sqrt(0.5)], 0, None),
    ]
    rows = [
        *((i, vector, 0, i) for i, vector in enumerate(invalid_vectors)),
        *valid_rows,
    ]
    result = embedding_dedup.near_duplicates(
        table([row[:2] for row in rows], EMBEDDING_SCHEMA)
    )
    assert_rows(
        result, [(vec_id, n_links, group) for vec_id, _, n_links, group in rows]
    )
    assert embedding_dedup.near_duplicates(table([], EMBEDDING_SCHEMA)).isEmpty()


def test_embedding_groups_with_near_duplicates_match_brute_force(
    spark, table, medium_data, tmp_path
):
    source_rows = spark.read.parquet(f"{medium_data}/embeddings.parquet").collect()
    vectors = np.array([row.embedding for row in source_rows])
    noise = np.random.default_rng(0).normal(size=(120, 64)) / 100
    vectors = np.vstack([vectors, vectors[[*range(40)] * 3] + noise])
    table(enumerate(vectors.tolist()), EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_duplicate_groups([*range(len(vectors))], vectors)
    ]
    assert sum(not is_canonical for *_, is_canonical in expected) >= 120
    assert_rows(queries.embedding_groups(spark, str(tmp_path)), expected)

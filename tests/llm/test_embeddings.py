import math

import numpy as np
import pyarrow as pa
import pytest

from matflow.llm import embeddings, queries
from tests.llm.texts import (
    assert_matches_sql,
    frame,
    reference_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_sample_data_matches_reference_sql(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    assert_matches_sql(
        queries.similar_embeddings(spark, medium_dir),
        "similar_embeddings",
        embeddings=df,
    )


@pytest.mark.parametrize(
    "dims, threshold, block_dims, task_rows, on_grid",
    [(64, 0.93, 8, 4_096, False), (10, 0.93, 3, 25, False), (7, 0.99, 4, 6, True)],
)
def test_counts_each_similar_pair_once(
    spark, dims, threshold, block_dims, task_rows, on_grid
):
    assert (
        embeddings._Subspaces(dims, block_dims, threshold)
        .depth(np.array([200]), task_rows)
        .all()
        == on_grid
    )
    rng = np.random.default_rng(0)
    # A third of the vectors cluster around one centroid, at distances on both sides of the threshold.
    centroids = rng.standard_normal((40, dims))[
        np.maximum(rng.integers(-20, 40, 500), 0)
    ]
    noise_scales = rng.choice([0, 0.15, 0.25, 0.3, 0.4], (500, 1)) * math.sqrt(
        (1 - threshold) / 0.07
    )
    vectors = centroids + rng.standard_normal((500, dims)) * noise_scales
    labels = rng.integers(0, 2, 500)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    components = reference_connected_components(range(500), zip(*np.nonzero(adjacency)))

    df = frame(spark, list(zip(range(500), vectors.tolist(), labels.tolist())), SCHEMA)
    result_df = embeddings.cluster_embeddings(
        df, threshold, block_dims=block_dims, task_numbers=task_rows * dims
    )
    expected = [
        (n, adjacency[n].sum(), components[n], components[n] == n) for n in range(500)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("n_parts", [1, 2])
def test_counts_links_in_dense_clusters_without_enumerating_all_pairs(
    monkeypatch, n_parts
):
    def spy_candidates(*args):
        for pairs in original_candidates(*args):
            pair_counts.append(pairs.shape[1])
            yield pairs

    original_candidates = embeddings._candidates
    pair_counts = []
    monkeypatch.setattr(embeddings, "_candidates", spy_candidates)
    monkeypatch.setattr(embeddings, "_SWEEP_COLUMNS", 300)
    rng = np.random.default_rng(0)
    # Two dense clusters, each with border points similar to only some of its members, plus outliers far from both.
    noise_scales = rng.choice([0.1, 0.36, 9], (3_000, 1), p=[0.8, 0.02, 0.18])
    vectors = (
        rng.standard_normal((2, 64))[np.arange(3_000) % 2]
        + rng.standard_normal((3_000, 64)) * noise_scales
    )
    parts = rng.integers(0, n_parts, 3_000)
    copies = rng.integers(1, 4, 3_000)
    tile_key = {
        "depth": 0,
        "block": embeddings._ALL_BLOCKS,
        "cell": 0,
        "low_part": 0,
        "high_part": n_parts - 1,
    }
    columns = {
        "point": range(3_000),
        "copies": copies,
        "embedding": vectors.tolist(),
        "part": parts,
    }
    result = embeddings._join_tile(
        0.93,
        8,
        0,
        pa.table(columns | {name: [tile_key[name]] * 3_000 for name in tile_key}),
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & ~np.eye(3_000, dtype=bool)
    tile_adjacency = adjacency & (parts[:, None] + parts == n_parts - 1)
    expected = {
        point: n_links
        for point, n_links in enumerate(tile_adjacency @ copies)
        if n_links
    }
    assert dict(zip(result["point"], result["n_links"])) == expected
    assert (result["root"] % 2 == result["point"] % 2).all() and len(
        set(result["root"])
    ) == 2
    assert sum(pair_counts) < 0.1 * tile_adjacency.sum() / 2


def test_uses_grid_only_when_it_reduces_replication():
    sizes = np.array([1, 10**4, 10**7])
    assert embeddings._Subspaces(64, 8, 0.93).depth(sizes, 4_096).tolist() == [0, 0, 0]
    assert (embeddings._Subspaces(64, 8, 0.995).depth(sizes, 4_096) > 0).tolist() == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "left, right",
    [(range(700), range(700)), (range(300), range(300, 700)), (range(9), ())],
)
def test_range_join_is_exact_beyond_float32_precision(left, right):
    points = 8_000 + np.random.default_rng(0).integers(0, 8, (700, 4))
    is_close = ((points[:, None] - points) ** 2).sum(axis=2) <= 9
    batches = embeddings._range_join(
        points, np.array(left, int), np.array(right, int), 9
    )
    pairs = sorted(
        (min(pair), max(pair)) for batch in batches for pair in batch.T.tolist()
    )
    assert pairs == [(i, j) for i in left for j in right if i < j and is_close[i, j]]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [
        (20, [1.0, 2.0], 0),
        (20, [1.0, 2.0], 0),
        (21, [1e300, 2e300], 0),
        (22, [1e-300, 2e-300], 0),
    ]
    rows += [
        (23, [1.0, 2.0], 0),
        (24, [1.0, 2.0], 1),
        (25, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    df = with_conflicting_columns(
        frame(spark, rows, SCHEMA), "n_links", "kept", "point", "dims"
    )
    singletons = [(n, 0, n, True) for n in (*range(14), 24, 25)]
    clustered = [(n, 3, 20, n == 20) for n in range(20, 24)]
    assert sorted(map(tuple, embeddings.cluster_embeddings(df).collect())) == sorted(
        singletons + clustered
    )
    assert embeddings.cluster_embeddings(frame(spark, [], SCHEMA)).count() == 0

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from kinfold.errors import KinfoldError
from kinfold.llm.centroids import candidate_centroids, cluster_embeddings
from kinfold.llm.hilbert import hilbert_keys
from tests.helpers import rows
from tests.llm import model
from tests.llm.helpers import sort_rows, with_clashing_columns

INVALID_VECTORS = [
    (-1, None),
    (-2, []),
    (-3, [1.0] * 10_000),
    (-4, [1.0, None, 2.0]),
    (-5, [math.nan, 0.0, 0.0]),
    (-6, [0.0, -math.inf, 0.0]),
    (None, None),
]


def embeddings(spark, vectors):
    ids = pa.array([vec_id for vec_id, _ in vectors], pa.int64())
    values = pa.array([vector for _, vector in vectors], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": values}))


def make_blobs(count, dimensions, n_centers, std_dev):
    rng = np.random.default_rng(count)
    centers = rng.uniform(-1, 1, (n_centers, dimensions))
    return (
        centers[rng.integers(n_centers, size=count)]
        + rng.normal(0, std_dev, (count, dimensions)),
        centers,
    )


def hilbert_argsort(cells, bits):
    return np.lexsort(hilbert_keys(cells, bits).T[::-1])


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2), (10, 1)]
)
def test_hilbert_keys_are_unique_and_consecutive_cells_are_adjacent(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    assert len(np.unique(hilbert_keys(cells, bits), axis=0)) == len(cells)
    assert (
        np.abs(np.diff(cells[hilbert_argsort(cells, bits)], axis=0)).sum(axis=1) == 1
    ).all()


def test_bounding_box_pruning_keeps_nearest_and_tied_centroids():
    rng = np.random.default_rng(0)
    for _ in range(500):
        (low, high), centroids = np.sort(
            rng.integers(-4, 5, (2, 3)), axis=0
        ), rng.integers(-6, 7, (8, 3))
        box_points = np.array(list(product(*map(range, low, high + 1))))
        distances = np.square(box_points[:, None] - centroids).sum(axis=2)
        nearest = np.nonzero(distances == distances.min(axis=1, keepdims=True))[1]
        assert set(nearest) <= set(candidate_centroids(low, high, centroids))


def test_hilbert_blocks_prune_most_centroids_for_well_separated_clusters():
    points, centroids = (
        (256 * values).astype(np.int64) for values in make_blobs(20_000, 64, 40, 0.02)
    )
    blocks = np.split(points[hilbert_argsort((points + 300) // 38, 4)], 400)
    assert (
        np.mean(
            [
                len(candidate_centroids(block.min(0), block.max(0), centroids))
                for block in blocks
            ]
        )
        < 8
    )


@pytest.mark.parametrize(("block_size", "partitions"), [(7, 5), (256, 1)])
def test_clusters_match_brute_force_with_edge_case_rows(spark, block_size, partitions):
    blob_vectors = list(enumerate(make_blobs(600, 3, 5, 0.2)[0].tolist()))
    duplicates = [(1000 + n, [0.5, 0.5, -0.5]) for n in range(300)]
    edge_cases = [
        blob_vectors[0],
        (None, [-0.001, -0.0, 3.0]),
        (2**63 - 1, [-2000.0, 0.0, 9.0]),
    ]
    vectors = [*blob_vectors, *duplicates, *INVALID_VECTORS, *edge_cases]
    input_df = with_clashing_columns(
        embeddings(spark, vectors).repartition(partitions), "cluster", "key", "point"
    )
    result = cluster_embeddings(
        input_df, k=12, dimensions=3, rounds=3, block_size=block_size
    )
    assignments, centroids = model.k_means(vectors, k=12, dimensions=3, rounds=3)
    assert rows(result.assignments) == sort_rows(assignments)
    distances = [
        [distance for _, cluster_id, distance in assignments if cluster_id == n]
        for n in range(12)
    ]
    assert rows(result.clusters) == [
        (n, centroids[n], len(dists), sum(dists)) for n, dists in enumerate(distances)
    ]


def test_tie_picks_lowest_cluster_id_and_empty_cluster_keeps_centroid(spark):
    result = cluster_embeddings(
        embeddings(spark, [(1, [-1.5]), (2, [-1.5])]), k=5, dimensions=1, scale=1
    )
    assert rows(result.assignments) == [(1, 0, 0), (2, 0, 0)]
    assert rows(result.clusters) == [(0, [-2], 2, 0), (1, [-2], 0, 0)]


def test_returns_empty_tables_when_all_vectors_are_invalid(spark):
    result = cluster_embeddings(embeddings(spark, INVALID_VECTORS), k=2, dimensions=3)
    assert rows(result.assignments) == rows(result.clusters) == []


def test_raises_when_distances_could_overflow(spark):
    with pytest.raises(KinfoldError, match="scale"):
        cluster_embeddings(embeddings(spark, [(1, [1e30])]), k=1, dimensions=1)

"""Test integer k-means and its distance bounds against brute-force reference results."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from channelmart.llm import queries
from channelmart.llm.clustering import KMeans, cluster_vectors
from channelmart.llm.simplex import (
    Simplex,
    to_exact_dtype,
    find_nearest_centroids,
    squared_distances,
)
from tests.compare import assert_matches_sql
from tests.helpers import values
from tests.llm.corpus import make_embeddings, with_clashing_columns


def reference_clustering(rows, config):
    points = {
        vec_id: [int(x * config.scale // 1) for x in vector] for vec_id, vector in rows
    }
    shuffled_ids = sorted(
        points, key=lambda n: sha256(f"{config.seed}:{n}".encode()).hexdigest()
    )
    centroids = [points[vec_id] for vec_id in shuffled_ids[: config.clusters]]

    def assign_cluster(point):
        distances = [
            sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(config.iterations):
        clusters = [[] for _ in centroids]
        for point in points.values():
            clusters[assign_cluster(point)[0]].append(point)
        means = [
            [sum(axis) // len(cluster) for axis in zip(*cluster)]
            for cluster in clusters
        ]
        centroids = [mean or previous for mean, previous in zip(means, centroids)]
    return centroids, sorted(
        (vec_id, *assign_cluster(point)) for vec_id, point in points.items()
    )


def make_point_distributions():
    rng = np.random.default_rng(2)
    centers = rng.integers(-900, 900, (8, 32))
    return {
        "clustered": centers[rng.integers(0, 8, 300)]
        + rng.integers(-40, 40, (300, 32)),
        "even": rng.integers(-1000, 1000, (300, 32)),
        "tied": rng.integers(-1, 2, (300, 3)),
        "on a line": np.outer(rng.integers(-50, 50, 300), [3, -1, 7, 0]),
        "all equal": np.full((300, 5), 7),
        "far from zero": 2**45 + rng.integers(-5, 5, (300, 6)),
        "of all sizes": rng.integers(-9, 9, (300, 6))
        * 8 ** rng.integers(0, 19, (300, 1)),
    }


@pytest.mark.parametrize("pivots", [1, 4, 40])
@pytest.mark.parametrize("shape", make_point_distributions())
def test_bounds_hold_and_never_prune_nearest_centroid(shape, pivots):
    points = make_point_distributions()[shape]
    simplex = Simplex(points[:60], pivots)
    centroids = points[-12:]
    lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(centroids))
    exact_distances = squared_distances(
        to_exact_dtype(points)[:, None], to_exact_dtype(centroids)
    )
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()
    clusters, distances = find_nearest_centroids(points, centroids, lower, upper)
    assert clusters.tolist() == exact_distances.argmin(axis=1).tolist()
    assert distances.tolist() == exact_distances.min(axis=1).tolist()


def test_bounds_prune_most_centroids_for_clustered_points():
    points = make_point_distributions()["clustered"]
    simplex = Simplex(points[:60], 8)
    lower, upper = simplex.bounds(simplex.apexes(points), simplex.apexes(points[-24:]))
    assert (lower > upper.min(axis=1, keepdims=True)).mean() > 0.8


@pytest.mark.parametrize("shape", ["clustered", "even", "tied", "all equal"])
def test_clusters_match_brute_force(spark, shape):
    rows = list(enumerate((make_point_distributions()[shape] / 1000).tolist(), -5))
    config = KMeans(
        dimensions=len(rows[0][1]), clusters=5, iterations=4, seed=7, pivots=6
    )
    result = cluster_vectors(make_embeddings(spark, rows, "double"), config)
    assert (result.centroids, values(result.members)) == reference_clustering(
        rows, config
    )


def test_skips_invalid_vectors_and_counts_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1e30, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [0.0, 0.0]),
        (20, [0.0, 0.0]),
        (None, [-4.0, 3.5]),
    ]
    input_df = with_clashing_columns(make_embeddings(spark, rows))
    result = cluster_vectors(input_df, KMeans(dimensions=2, clusters=1, scale=1))
    assert result.centroids == [[-2, 1]]
    assert values(result.with_inertia()) == [
        (None, 0, 8, 18, 18),
        *[(20, 0, 5, 18, 18)] * 2,
    ]

    excess_clusters_result = cluster_vectors(input_df, KMeans(dimensions=2, scale=1))
    assert excess_clusters_result.centroids == [[0, 0], [0, 0], [-4, 3]]
    assert values(excess_clusters_result.members, "cluster") == [0, 0, 2]


def test_distances_overflowing_int64_are_compared_exactly_and_reported_as_null(spark):
    input_df = make_embeddings(
        spark, [(1, [2.0**50]), (2, [-(2.0**50)]), (3, [3.0])], "double"
    )
    result = cluster_vectors(input_df, KMeans(dimensions=1, clusters=1))
    assert result.centroids == [[1024]]
    assert values(result.with_inertia(), "vec_id", "distance", "inertia") == [
        (1, None, None),
        (2, None, None),
        (3, 2048**2, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(make_embeddings(spark, []), KMeans(dimensions=2))
    assert result.centroids == [] and result.with_inertia().isEmpty()


def test_vector_clusters_match_sql_on_snapshot(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.01"
    result_df = queries.vector_clusters(spark, snapshot_dir)
    assert assert_matches_sql(result_df, queries.VECTOR_CLUSTERS_SQL, snapshot_dir) > 0

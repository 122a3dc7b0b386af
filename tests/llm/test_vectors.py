from __future__ import annotations

import numpy as np
import pytest

from channelmart.llm import graph_search, queries
from channelmart.llm.blocks import BlockStore
from channelmart.llm.graph_search import (
    GraphConfig,
    build_index,
    exact_search,
    recall,
    search,
)
from channelmart.llm.grid_intervals import (
    Grid,
    find_leaf_links,
    find_candidate_leaf_pairs,
)
from channelmart.llm.grid_join import grid_join, find_candidate_block_pairs
from channelmart.llm.pruned_graph import robust_prune
from tests.helpers import values
from tests.llm.corpus import (
    make_embeddings,
    connected_components,
    table,
    with_clashing_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("inf"), 1.0],
]


def make_clustered_vectors(count: int, dim: int, spread: float) -> np.ndarray:
    """Generate random vectors, with a third in one tight cluster and some exact duplicates."""
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((count, dim))
    vectors[::3] = vectors[0] + spread * vectors[::3]
    vectors[1:200:5] = vectors[1]
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize(("width", "block_vectors"), [(6, 20), (32, 1200)])
def test_grid_join_matches_brute_force(spark, width, block_vectors):
    vectors = make_clustered_vectors(1500, width, 0.25)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result_df = grid_join(
        make_embeddings(spark, enumerate(vectors.tolist())), block_vectors=block_vectors
    )
    assert values(result_df) == [
        (n, adjacency[n].sum() - 1, c, c == n) for n, c in enumerate(components)
    ]


def test_candidate_pairs_exclude_distant_blocks(spark):
    collinear_points = [
        (n, [n + offset, 0.0]) for n in range(100) for offset in (0.0, 0.8)
    ]
    points_df = table(
        spark, "block bigint, coordinates array<double>", collinear_points
    )
    expected = [(n, n + step) for n in range(100) for step in (0, 1) if n + step < 100]
    assert (
        values(find_candidate_block_pairs(points_df, 100, 2, epsilon=0.3)) == expected
    )


def test_intervals_split_at_cluster_boundaries():
    sizes = [500, 700, 300, 600]
    angles = np.radians([170, 120, 60, 10])
    vectors = np.repeat(
        np.column_stack([np.cos(angles), np.sin(angles)]), sizes, axis=0
    )
    root = Grid(np.eye(2), 0.95).interval(0, vectors)
    pairs = [
        (left.start, right.start, len(left))
        for left, right in find_candidate_leaf_pairs(root, root)
    ]
    assert pairs == [(0, 0, 500), (500, 500, 700), (1200, 1200, 300), (1500, 1500, 600)]


@pytest.mark.parametrize("margin", [1e-12, -1e-12])
def test_links_near_threshold_are_unaffected_by_float32_rounding(margin):
    grid = Grid(np.eye(2), 0.95)
    for base_angle in np.linspace(0, 6, 200):
        left, right = (
            grid.interval(start, np.array([[np.cos(angle), np.sin(angle)]]))
            for start, angle in enumerate(
                [base_angle, base_angle + np.arccos(0.95 + margin)]
            )
        )
        assert len(find_leaf_links(left, right)[0]) == (margin > 0)


def test_block_store_reads_all_files_in_block(spark):
    blocks = BlockStore.store(
        spark.range(30, numPartitions=3).selectExpr("id", "id % 2 AS odd"), "odd"
    )
    assert blocks.read(1).sort_by("id").to_pydict() == {"id": list(range(1, 30, 2))}
    assert blocks.read(2).to_pydict() == {"id": []}


def test_grid_join_handles_edge_case_vectors_and_ids(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        (20, [1e200]),
        (21, [19.0, 5.0, 3.0, 2.0, 1.0]),
    ]
    rows += [
        (22, [0.0, 1e-200]),
        (22, [0.0, 1e-200]),
        (None, [0.0, 3.0]),
        (None, [-1.0]),
    ]
    assert values(
        grid_join(with_clashing_columns(make_embeddings(spark, rows, "double")))
    ) == [
        *[
            (None, 0, None, False),
            (None, 2, 22, False),
            *((n, 0, n, True) for n in range(12)),
        ],
        *[(20, 1, 20, True), (21, 1, 20, False), (22, 2, 22, True), (22, 2, 22, True)],
    ]


@pytest.mark.parametrize("length_spread", [0.0, 0.6])
def test_graph_search_meets_recall_target(spark, length_spread):
    scales = np.random.default_rng(1).lognormal(0, length_spread, (6000, 1))
    vectors = make_clustered_vectors(6000, 48, 0.05) * scales
    df = make_embeddings(spark, enumerate(vectors.tolist()), "double")
    index = build_index(df, GraphConfig(shard_vectors=2000))
    query_df = df.filter("vec_id % 20 = 0")
    approx_df = search(index, query_df).cache()
    exact_df = exact_search(index, query_df).cache()

    def find_nearest(query_id: int) -> list[int]:
        order = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        return order[order != query_id][:20].tolist()

    expected = [
        (q, rank, v)
        for q in range(0, 6000, 20)
        for rank, v in enumerate(find_nearest(q), 1)
    ]
    assert (
        index.count() == 6000
        and values(exact_df, "query_id", "rank", "vec_id") == expected
    )
    assert recall(approx_df, exact_df) >= 0.9
    assert all(
        score == pytest.approx(vectors[q] @ vectors[v])
        for q, _, v, score in values(approx_df)
    )
    spark.catalog.clearCache()


def test_search_merges_hits_across_shard_ranges_and_breaks_ties_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(graph_search, "_QUERIES_PER_BLOCK", 7)
    vectors = np.random.default_rng(2).integers(1, 4, (300, 3)).astype(float)
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    result_df = search(
        build_index(df, GraphConfig(shard_vectors=30)), df.filter("vec_id % 10 = 0")
    )
    expected = []
    for query_id in range(0, 300, 10):
        scores = vectors @ vectors[query_id]
        order = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, v, scores[v]) for rank, v in enumerate(order[:20], 1)
        ]
    assert values(result_df) == expected


def test_shard_size_scales_with_row_count_up_to_memory_limit():
    config = GraphConfig()
    assert [config.shards(count, 64) for count in (0, 2**16, 2**20, 2**30)] == [
        1,
        8,
        32,
        2**14,
    ]
    assert config.shards(2**30, 1024) == 2**17


def test_small_index_ranks_all_valid_vectors_and_breaks_ties_by_id(spark):
    rows = [
        *enumerate(INVALID_VECTORS),
        (None, [9.0, 9.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    rows += [(13, [2.0, 5.0]), (12, [2.0]), (11, [2.0, 5.0]), (14, [-1.0, 0.0])]
    df = with_clashing_columns(make_embeddings(spark, rows))
    assert values(search(build_index(df), df.filter("vec_id <= 10"))) == [
        *[(10, 1, 11, 2.0), (10, 2, 12, 2.0), (10, 3, 13, 2.0), (10, 4, 14, -1.0)]
    ]


def test_pruning_keeps_one_edge_per_direction():
    angles = np.radians([0, 10, 12, 14, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 4, -1]]), 3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 4, -1]]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings(spark, [])
    assert (
        grid_join(empty_df).isEmpty()
        and search(build_index(empty_df), empty_df).isEmpty()
    )


def test_queries_match_brute_force_on_snapshot(spark, data_dir):
    snapshot_dir = f"{data_dir}/sf0.1"
    rows = values(
        queries.read(spark, snapshot_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows))
    dot_products = vectors @ vectors.T
    norms = np.sqrt(dot_products.diagonal())
    np.fill_diagonal(dot_products, -np.inf)

    expected_links = (dot_products / np.outer(norms, norms) >= 0.95).sum(axis=1)
    actual_links = values(
        queries.near_duplicate_vectors(spark, snapshot_dir), "vec_id", "n_links"
    )
    assert actual_links == list(zip(ids, expected_links))

    query_idx = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[q], ids[v])
        for q in query_idx
        for v in np.argsort(-dot_products[q], kind="stable")[:20]
    }
    actual = values(
        queries.nearest_neighbours(spark, snapshot_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)

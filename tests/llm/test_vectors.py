"""Test top-k search and near-duplicate embedding clustering against brute force."""

from itertools import combinations

import numpy as np
import pytest

from gridframe.llm.embedding_dedup import cluster_duplicate_embeddings
from gridframe.llm.kd_tree import NO_ID, Euclidean, KdTree
from gridframe.llm.top_k import top_k_search
from tests.llm.corpus import (
    VECTORS_SCHEMA,
    with_extra_columns,
    reference_connected_components,
    table,
)
from tests.tables import collect_rows

INVALID_VECTORS = [None, [], [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: a @ b,
    "euclidean": lambda a, b: -((a - b) ** 2).sum(),
}


@pytest.mark.parametrize(
    "metric, dimensions",
    [("inner_product", 16), ("inner_product", 2), ("euclidean", 3)],
)
def test_search_matches_brute_force_with_ties_and_multiple_rounds(
    spark, metric, dimensions
):
    points = (
        np.random.default_rng(dimensions)
        .integers(-4, 5, (600, dimensions))
        .astype(float)
    )
    points[::3] = points[0]
    vectors_df = table(
        spark,
        VECTORS_SCHEMA,
        [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())],
    )
    expected = []
    for query_id in range(0, 600, 20):
        ranked = sorted(
            (-SCORE_FUNCTIONS[metric](points[query_id], points[other_id]), other_id)
            for other_id in range(600)
            if other_id != query_id
        )
        expected += [
            (query_id, rank, other_id, -neg_score)
            for rank, (neg_score, other_id) in enumerate(ranked[:7], start=1)
        ]
    top_k_df = top_k_search(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        metric,
        shard_rows=50,
        block_rows=9,
        leaf_size=4,
    )
    assert collect_rows(top_k_df) == expected


def test_search_skips_invalid_rows_and_returns_all_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [2.0, 1.0], None),
        (2, [2.0, 1.0], 0),
        (3, [9.0, 9.0], 0),
        (3, [-1.0, 5.0], 0),
    ]
    rows += [
        (None, [7.0, 7.0], 0),
        (4, [1.0, 1.0, 1.0], 0),
        *((9 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    vectors_df = with_extra_columns(
        table(spark, VECTORS_SCHEMA, rows), "score", "shard", "rank"
    )
    expected = [
        (1, 1, 2, 2),
        (1, 2, 3, -1),
        (2, 1, 3, 3),
        (2, 2, 1, 2),
        (3, 1, 2, 3),
        (3, 2, 1, -1),
    ]
    assert collect_rows(top_k_search(vectors_df, vectors_df)) == expected


def test_kd_tree_prunes_with_bounding_boxes_and_propagated_bound():
    class CountingMetric(Euclidean):
        compared = 0

        @classmethod
        def scores(cls, queries, points):
            cls.compared += len(queries) * len(points)
            return super().scores(queries, points)

    tree = KdTree(
        np.arange(4096), np.random.default_rng(0).random((4096, 2)), leaf_size=16
    )
    query = (np.array([[0.3, 0.6]]), np.array([-1]))
    assert (
        len(
            tree.search(
                *query, np.array([-np.inf]), np.array([NO_ID]), 5, CountingMetric
            )[0]
        )
        == 5
    )
    unbounded_comparisons, CountingMetric.compared = CountingMetric.compared, 0
    assert (
        len(
            tree.search(*query, np.array([-1e-12]), np.array([0]), 5, CountingMetric)[0]
        )
        == 0
    )
    assert CountingMetric.compared <= 16 < unbounded_comparisons < 200


@pytest.mark.parametrize(
    "dimensions, threshold, block, tile",
    [(32, 0.98, 8, 999), (13, 0.98, 4, 8), (3, 0.99, 2, 16)],
)
def test_near_duplicate_clusters_match_brute_force(
    spark, dimensions, threshold, block, tile
):
    rng = np.random.default_rng(dimensions)
    centres = rng.standard_normal((12, dimensions))[
        np.minimum(rng.integers(0, 18, 400), 11)
    ]
    noise_scale = (
        np.sqrt(1 - threshold)
        * np.linalg.norm(centres, axis=1, keepdims=True)
        / np.sqrt(dimensions)
    )
    points = (centres + noise_scale * rng.standard_normal(centres.shape)) * rng.uniform(
        0.1, 50, (400, 1)
    )
    points[350:], labels = points[0], rng.integers(0, 2, 400).tolist()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= threshold
    edges = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if labels[a] == labels[b] and is_similar[a, b]
    ]
    expected = [
        (node, count, root, node == root)
        for node, (count, root) in reference_connected_components(
            range(400), edges
        ).items()
    ]
    vectors_df = table(spark, VECTORS_SCHEMA, zip(range(400), points.tolist(), labels))
    assert (
        collect_rows(cluster_duplicate_embeddings(vectors_df, threshold, block, tile))
        == expected
    )


def test_invalid_or_unmatched_vectors_form_singleton_clusters(spark):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS, [0.0, 0.0]] * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    rows = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
        (3, None, 1),
    ]
    rows += [
        (None, [1.0, 2.0], 1),
        *((vec_id, *row) for vec_id, row in enumerate(singletons, start=10)),
    ]
    clusters_df = cluster_duplicate_embeddings(
        with_extra_columns(table(spark, VECTORS_SCHEMA, rows), "point", "node", "kept")
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))
    ]
    assert collect_rows(clusters_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *expected_singletons,
    ]


def test_handles_empty_input(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert (
        top_k_search(empty_df, empty_df).collect()
        == cluster_duplicate_embeddings(empty_df).collect()
        == []
    )

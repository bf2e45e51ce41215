"""Tests for approximate nearest neighbour search, checked against brute force."""

import math

import numpy as np
import pytest

from lotkeeper.llm.neighbours import GraphIndex
from lotkeeper.llm.proximity_graph import ProximityGraph, GraphSettings
from tests.llm.support import with_conflicting_columns


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def generate_skewed_vectors(count):
    """Generate random unit vectors, a third of which form one tight cluster."""
    vectors = np.random.default_rng(0).normal(size=(count, 64))
    vectors[::3] = vectors[0] + 0.03 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_recall_and_scores_across_shards_and_blocks(spark):
    vectors = generate_skewed_vectors(6000)
    vectors_df = create_vectors_df(
        spark,
        [(n, (vector * (1 + n % 5)).tolist()) for n, vector in enumerate(vectors)],
    )
    index = GraphIndex.build(vectors_df, shard_size=2000)
    neighbours = index.search(
        vectors_df.filter("vec_id % 50 = 0"), block_size=50
    ).collect()
    similarities = vectors @ vectors.T - 2 * np.eye(len(vectors))
    exact_pairs = {
        (q, int(n))
        for q in range(0, 6000, 50)
        for n in np.argsort(-similarities[q])[:5]
    }
    assert len(neighbours) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.95 * len(exact_pairs)
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(similarities[query_id, vec_id], 1e-12)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        *[(n, [2.0, 0.0]) for n in range(10, 400)],
        *[(0, [1.0, 0.0])] * 2,
        (1, None),
        (2, [0.0, 0.0]),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, []),
        (None, [1.0, 0.0]),
        (7, [1e300, 0.0, 0.0]),
        (8, [-1e-300, 0.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(create_vectors_df(spark, rows))
    neighbours_df = GraphIndex.build(vectors_df, shard_size=150).search(
        vectors_df.filter("vec_id <= 10"), k=3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        *[(0, 1, 10, 1.0), (0, 2, 11, 1.0), (0, 3, 12, 1.0)],
        *[(7, 1, 8, -1.0), (8, 1, 7, -1.0)],
        *[(10, 1, 0, 1.0), (10, 2, 11, 1.0), (10, 3, 12, 1.0)],
    ]


def test_all_nodes_are_reachable_with_bounded_degree():
    vectors = generate_skewed_vectors(600).astype(np.float32)
    graph = ProximityGraph.build(vectors, GraphSettings(degree=4, beam=8))
    assert graph.edges.shape == (600, 4)
    assert sorted(graph.search(vectors[:1], width=600)[0]) == list(range(600))


def test_empty_index(spark):
    empty_df = create_vectors_df(spark, [])
    assert (
        GraphIndex.build(empty_df)
        .search(create_vectors_df(spark, [(0, [1.0])]))
        .collect()
        == []
    )

"""Tests for vantage-point tree search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetodds.llm.neighbours import TreeSettings, nearest_neighbours
from fleetodds.llm.vantage_tree import TreeSearch, VantagePointTree
from fleetodds.operators.staging import create_local_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            n for n in vectors if n != query_id and len(vectors[n]) == len(query)
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vectors[n])), n) for n in candidate_ids
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_relaxation_trades_recall_for_fewer_comparisons():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * rng.uniform(
        1, 1.05, (6000, 1)
    )
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected_ids = np.argsort(-scores, axis=1)[:, :10]
    tree = VantagePointTree(np.arange(6000), vectors, leaf_size=16)
    exact, moderate, aggressive = (
        TreeSearch(tree, np.arange(200), vectors[:200], 10, factor)
        for factor in (1, 1.5, 20)
    )

    def compute_recall(search):
        return (
            np.mean([len(set(a) & set(b)) for a, b in zip(search.ids, expected_ids)])
            / 10
        )

    assert (exact.ids == expected_ids).all()
    assert compute_recall(aggressive) < 0.9 <= compute_recall(moderate)
    assert (
        aggressive.comparisons
        < moderate.comparisons
        < exact.comparisons
        < 200 * 6000 / 2
    )


def test_sharded_exact_search_handles_ties_and_edge_case_rows(spark):
    rng = np.random.default_rng(1)
    quantized_vectors = rng.integers(1, 9, (300, 4)) * rng.choice([-1, 1], (300, 4)) / 4
    vectors = dict(enumerate(quantized_vectors.tolist(), -20))
    vectors |= {n: [2.0, 2.0, 2.0, 2.0] for n in range(300, 450)}
    vectors |= {500: [1.0, 0.0], 501: [-1.0, 0.0], 502: [0.0, 1.0], 510: [1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        *([9.0, 9.0, 9.0, x] for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *vectors.items(),
        *zip(range(600, 700, 10), invalid_vectors),
        (None, [9.0] * 4),
    ]
    rows += [(0, vectors[0]), (10, [9.0] * 4)]
    vectors_df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        {"shard": F.lit("x"), "score": F.lit("x")}
    )
    settings = TreeSettings(relaxation=1, leaf_size=8, shard_rows=120, block_queries=30)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, settings
    ).collect()
    assert sorted(actual) == sorted(
        brute_force_knn(vectors, [n for n in vectors if n % 10 == 0], 5)
    )


@pytest.mark.parametrize("stretch", [3, 10])
def test_large_norm_outlier_does_not_reduce_recall_by_default(spark, stretch):
    points = np.random.default_rng(2).normal(size=(2000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[1] *= stretch
    # Quantize to multiples of 1/4096 so dot products are exact regardless of summation order.
    vectors = dict(enumerate((np.round(points * 4096) / 4096).tolist()))
    vectors_df = create_local_dataframe(spark, list(vectors.items()), SCHEMA)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 20
    ).collect()
    assert sorted(actual) == sorted(brute_force_knn(vectors, range(0, 2000, 100), 20))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = create_local_dataframe(spark, rows, SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df, 3).collect() == []

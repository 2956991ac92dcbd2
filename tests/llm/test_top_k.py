"""Tests for pruned top-k search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallymart.llm.top_k import (
    DistanceIndex,
    SegmentIndex,
    nearest_neighbours,
    quantise,
    segment_statistics,
    top_inner_products,
)
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support.compare import assert_same_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, rows, k):
    results = []
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(scored[:k])
        ]
    return results


def test_upper_bounds_tighten_monotonically_to_exact_scores():
    points = np.random.default_rng(0).integers(-50, 50, (40, 30))
    levels = [segment_statistics(points, length) for length in (32, 16, 4, 2, 1)]
    bounds = [level @ level.T for level in levels]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    assert bounds[-1] == pytest.approx(points @ points.T)


def test_prunes_most_rows_before_exact_scoring():
    rng = np.random.default_rng(0)
    base_vectors = np.repeat(rng.integers(-50, 50, (5000, 16)), 4, axis=1)
    points = base_vectors + rng.integers(-5, 5, (5000, 64))
    index = SegmentIndex(np.arange(5000), points, (16, 4, 2))
    results = index.search(np.arange(10), points[:10], 5)
    rows = list(enumerate(points.tolist()))
    assert results.tolist() == [
        [q, i, score] for q, _, i, score in brute_force_top_k(rows[:10], rows, 5)
    ]
    assert index.exact_scores < 0.05 * 10 * 5000


@pytest.mark.parametrize("blocks", [{}, {"block_queries": 30, "block_rows": 50}])
def test_matches_brute_force_with_ties_duplicates_and_ragged_vectors(spark, blocks):
    points = (
        np.random.default_rng(1).integers(-2, 3, (200, 7)).tolist() + [[1] * 7] * 100
    )
    rows = [
        *enumerate(points),
        (7, points[7]),
        (300, []),
        (301, [9, 9]),
        (302, [1] * 500),
    ]
    invalid_rows = [(None, [9] * 7), (400, None), (401, [9, None])]
    queries = rows[::3] + rows[-3:-1]
    queries_df = make_vectors_df(spark, queries + queries[:2] + invalid_rows)
    result_df = top_inner_products(
        queries_df, make_vectors_df(spark, rows + invalid_rows), 6, **blocks
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 6))


def test_nearest_neighbours_matches_brute_force_and_prunes_most_rows(spark):
    rng = np.random.default_rng(2)
    base_vectors = np.repeat(rng.integers(-9, 9, (2000, 4)), 8, axis=1)
    points = np.vstack(
        [base_vectors + rng.integers(-1, 2, base_vectors.shape), np.ones((50, 32), int)]
    )
    rows = list(enumerate(points.tolist()))
    expected = []
    for query_id, query in rows[::101]:
        distances = ((points - query) ** 2).sum(axis=1).tolist()
        nearest = sorted(
            (d, vec_id) for vec_id, d in enumerate(distances) if vec_id != query_id
        )
        expected += [
            (query_id, n + 1, vec_id, d) for n, (d, vec_id) in enumerate(nearest[:5])
        ]
    result_df = nearest_neighbours(
        make_vectors_df(spark, rows[::101]),
        make_vectors_df(spark, rows),
        5,
        block_rows=700,
    )
    assert_same_rows(result_df, expected)
    index = DistanceIndex(np.arange(len(points)), points, (16, 4, 2))
    index.search(np.arange(10), points[:10], 5)
    assert index.exact_scores < 0.1 * 10 * len(points)


@pytest.mark.parametrize("index_type", [SegmentIndex, DistanceIndex])
def test_raises_when_scores_could_overflow(index_type):
    ids = np.arange(2)
    points = np.array([[2**32], [-(2**32)]])
    with pytest.raises(OverflowError):
        index_type(ids, points, (2,)).search(ids, points, 1)


@pytest.mark.parametrize("size", [0, 7, 8, 127, 128, 2**15 - 1, 2**15, 2**29])
def test_scores_are_exact_at_integer_type_boundaries(size):
    ids = np.arange(3)
    points = np.array([[size, size], [size, size], [-size, -size]])
    products = SegmentIndex(ids, points, (2,)).search(ids[:1], points[:1], 2)
    distances = DistanceIndex(ids, points, (2,)).search(ids[:1], points[:1], 2)
    assert products[:, 2].tolist() == [2 * size**2, -2 * size**2]
    assert distances[:, 2].tolist() == [0, -8 * size**2]


def test_results_are_exact_with_large_scores_and_fewer_than_k_rows(spark):
    rows = [(n, [10**9, n]) for n in range(1, 4)]
    queries = [(1, [10**9, 1]), (1, [0, -1])]
    result_df = top_inner_products(
        make_vectors_df(spark, queries), make_vectors_df(spark, rows), 20
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 20))


def test_quantise_floors_values_and_rejects_invalid_vectors(spark):
    invalid_vectors = [None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame(
        enumerate([[0.5, -0.001], [], *invalid_vectors]), "doc_id int, v array<float>"
    )
    result = collect_by_id(df.withColumn("v", quantise(col("v"), 64)), "v")
    assert result == {0: [32, -1], 1: [], 2: None, 3: None, 4: None, 5: None}
    with pytest.raises(PySparkException, match="too long"):
        df.select(quantise(col("v"), 10**12)).collect()


def test_empty_tables(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, vectors_df, 3).count() == 0

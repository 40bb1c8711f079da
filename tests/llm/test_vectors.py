"""Whitening and nearest neighbours against plain numpy on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordcast.llm.neighbours import nearest_neighbours
from wordcast.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, position long, near string"
ODD = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0]]


def table(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v, "x", 1, "y") for i, v in enumerate(vectors)], SCHEMA)


def sample(rows, width, seed=1):
    return np.random.default_rng(seed).normal(size=(rows, width)).astype(np.float32)


def test_whitened_rows_match_numpy(spark):
    vectors = sample(200, 5) @ np.diag([5, 3, 2, 1, 0.5]).astype(np.float32)
    copied = np.concatenate([vectors, vectors[:1].repeat(100, axis=0)])
    rows = whiten(table(spark, copied.tolist()).union(table(spark, ODD, 900))).collect()
    x = np.floor(256 * copied.astype(float))
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    expected = (x - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(rows) == 4 * len(copied)
    for r in rows:
        assert r.n == n
        assert r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert abs(r.whitened) == pytest.approx(abs(expected[r.vec_id, r.component - 1]), abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        assert r.identity_error < 1e-9


def test_components_without_variance_are_left_out(spark):
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).collect() == []
    assert {r.component for r in whiten(table(spark, [[1.0, 2.0], [2.0, 2.0], [4.0, 2.0]])).collect()} == {1}
    assert whiten(table(spark, ODD)).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    rows = whiten(table(spark, [[1e14], [-1e14], [1.0]])).collect()
    assert len(rows) == 3 and {r.deviation for r in rows if r.vec_id < 2} == {None}


def brute_force(vectors, query, k):
    products = vectors.astype(float) @ vectors[query].astype(float)
    return [int(i) for i in np.lexsort((np.arange(len(vectors)), -products)) if i != query][:k]


def test_small_tables_are_searched_completely(spark):
    vectors = np.concatenate([sample(40, 3), sample(1, 3, 2).repeat(30, axis=0)])
    rows = nearest_neighbours(table(spark, vectors.tolist() + ODD + [[0.0] * 3]), F.col("vec_id") % 10 == 0, k=20).collect()
    for query in range(0, 70, 10):
        found = sorted((r.rank, r.vec_id) for r in rows if r.query_id == query)
        assert found == list(enumerate(brute_force(vectors, query, 20), 1))
    assert {r.query_id for r in rows} == set(range(0, 70, 10))
    assert all(r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id])) for r in rows)


def test_most_of_the_nearest_vectors_are_found(spark):
    vectors = sample(3000, 32)
    rows = nearest_neighbours(table(spark, vectors.tolist()), F.col("vec_id") % 50 == 0, k=20).collect()
    found = {(r.query_id, r.vec_id) for r in rows}
    hits = [(q, i) in found for q in range(0, 3000, 50) for i in brute_force(vectors, q, 20)]
    assert len(rows) == len(hits) and np.mean(hits) > 0.9


def test_odd_tables(spark):
    everything = F.lit(True)
    assert nearest_neighbours(table(spark, []), everything).collect() == []
    assert nearest_neighbours(table(spark, [[1.0]]), everything).collect() == []
    assert nearest_neighbours(table(spark, [[1.0], [2.0]]), F.lit(False)).collect() == []
    with pytest.raises(ValueError):
        nearest_neighbours(table(spark, [[1.0], [1.0, 2.0]]), everything)

"""Whitening and clustering against plain numpy and Python, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from poolscope.llm import clusters, vectors, whitening

RNG = np.random.default_rng(11)
SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"


def rows(size: int) -> list[tuple]:
    """Vectors with nulls, odd components, another length, repeats and, among the good ones, dependent dimensions."""
    base = RNG.normal(0, 0.1, (120, size)).astype(np.float32) * np.linspace(1, 3, size, dtype=np.float32)
    base[:, 1] = 0.25
    good = [[float(c) for c in v] for v in [*base, base[0], base[0]]]
    bad = [None, [], good[0][:-1], [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]], [1e30, *good[0][1:]]]
    return [(k, v, "mine", 1) for k, v in enumerate(good + bad)]


def test_whitened_components_are_those_of_the_covariance(spark):
    data = rows(12)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, *_ in data[:122]], dtype=object)
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total).astype(float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    table, found = whitening.whiten(spark.createDataFrame(data, SCHEMA).repartition(3), components=20)
    got = {r["vec_id"]: r for r in table.collect()}
    assert sorted(got) == list(range(122)) and found.n == n
    assert len(found.variances) == 11  # one dimension is constant
    assert found.variances == pytest.approx(values[::-1][:11], rel=1e-9)
    assert found.identity_error < 1e-9 and found.explained.sum() == pytest.approx(1)
    expected = centred @ directions[:, ::-1][:, :11] / np.sqrt(values[::-1][:11])
    own = np.array([got[k]["whitened"] for k in range(n)])
    assert np.abs(own * np.sign((own * expected).sum(axis=0)) - expected).max() < 1e-6
    for k in range(n):
        assert int(got[k]["deviation"]) == sum(int(v) ** 2 for v in n * x[k] - total)


def test_squares_are_exact_for_large_numbers():
    x = RNG.integers(-(2**45), 2**45, (5, 64))
    assert [int(s) for s in whitening.squares(x)] == [sum(int(v) ** 2 for v in row) for row in x]


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    table, found = whitening.whiten(same)
    assert [(r["vec_id"], int(r["deviation"]), r["whitened"]) for r in table.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    assert whitening.whiten(same.limit(0))[0].count() == 0


def plain_clusters(data: list[tuple], size: int) -> tuple[dict, list]:
    """The same rounds without bounds or arrays."""
    x = {k: [math.floor(1024 * c) for c in v] for k, v in data}
    order = sorted(x, key=lambda k: (hashlib.sha256(f"3:{k}".encode()).hexdigest(), x[k]))
    centroids = [x[k] for k in order[:8]]
    distance = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    for turn in range(11):
        near = {k: min((distance(v, c), j) for j, c in enumerate(centroids)) for k, v in x.items()}
        for j in range(len(centroids) if turn < 10 else 0):
            own = [x[k] for k, (_, c) in near.items() if c == j]
            centroids[j] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[j]
    return near, centroids


@pytest.mark.parametrize("sample", [4_000, 20])
def test_clusters_match_plain_rounds(spark, monkeypatch, sample):
    monkeypatch.setattr(clusters, "PIVOT_SAMPLE", sample)
    data = rows(6)
    near, centroids = plain_clusters([(k, v) for k, v, *_ in data[:122]], 6)
    own = vectors.integers(spark.createDataFrame(data, SCHEMA).repartition(3), 6)
    table, ended = clusters.cluster(own, clusters.hashed_starts(own))
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in table.collect()} == near
    assert ended.tolist() == centroids


def test_pivots_rule_out_most_centroids():
    middles = RNG.integers(-3000, 3000, (8, 64))
    x = (middles[RNG.integers(0, 8, 4000)] + RNG.integers(-200, 200, (4000, 64))).astype(np.int64)
    pivots = clusters.Pivots(middles + RNG.integers(-20, 20, middles.shape))
    bounds = pivots.bounds(pivots.distances(x), middles)
    exact = np.stack([clusters.squared(x, c) for c in middles], axis=1)
    assert (bounds**2 <= exact).all()
    cluster, distance, computed = clusters.nearest(x, middles, bounds)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert computed < 2 * len(x)


def test_ties_go_to_the_first_centroid_and_few_vectors_make_few_clusters(spark):
    own = vectors.integers(spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [-1.0])], "vec_id long, embedding array<float>"), 1)
    table, _ = clusters.cluster(own, np.array([[-10], [10], [10]]), rounds=0)
    assert sorted((r["vec_id"], r["cluster"]) for r in table.collect()) == [(1, 1), (1, 1), (2, 0)]
    assert len(clusters.hashed_starts(own)) == 3 and len(clusters.hashed_starts(own.limit(0))) == 0

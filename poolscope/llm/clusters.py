"""Clustering of embeddings around centroids (k-means), exact to the last digit.

Most centroids are ruled out for a vector without computing their distance. For two fixed pivots p and s, Ptolemy's
inequality gives the lower bound |d(x,p) d(c,s) - d(x,s) d(c,p)| / d(p,s) of the distance of vector x and centroid c. The
vectors' distances to the pivots are computed once and stored beside them; those of the few centroids are new in each
round. Bounds are lowered by more than their rounding errors, and what they leave is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import load
from poolscope.llm.vectors import added, integers, matrix, partial
from poolscope.session import written

CENTROIDS = 8
ROUNDS = 10
DIMENSION = 64

# About this many vectors are clustered on the driver to place the pivots. They change the number of comparisons, never a result.
PIVOT_SAMPLE = 4_000

# Far above the rounding errors of a bound, relative to the products it is made of.
SLACK = 1e-12


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


@dataclass
class Pivots:
    """Fixed points, and the distances between them."""

    points: np.ndarray

    def distances(self, x: np.ndarray) -> np.ndarray:
        """The distance of each row to each pivot."""
        return np.sqrt(np.stack([squared(x, point) for point in self.points], axis=1))

    def bounds(self, near: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For each vector, given by its distances to the pivots, a lower bound of its distance to each centroid."""
        own, between = self.distances(centroids), self.distances(self.points)
        least = np.zeros((len(near), len(centroids)))
        for p, s in combinations(range(len(self.points)), 2):
            if between[p, s]:
                one, other = np.outer(near[:, p], own[:, s]), np.outer(near[:, s], own[:, p])
                np.maximum(least, (np.abs(one - other) - SLACK * (one + other)) / between[p, s], out=least)
        return least


def nearest(x: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(number of the nearest centroid, squared distance to it, distances computed); of equally near ones the first."""
    cluster = bounds.argmin(axis=1)
    best, computed, first = squared(x, centroids[cluster]), len(x), cluster.copy()
    for k, centroid in enumerate(centroids):
        open_ = np.flatnonzero((first != k) & (bounds[:, k] ** 2 * (1 - SLACK) <= best))
        distance = squared(x[open_], centroid)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (k < cluster[open_]))
        best[open_[closer]], cluster[open_[closer]] = distance[closer], k
        computed += len(open_)
    return cluster, best, computed


def sums(x: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """For each cluster the sums of its vectors' components, and their number."""
    total = np.zeros((k, x.shape[1] + 1), np.int64)
    for c in np.unique(cluster):
        own = x[cluster == c]
        total[c] = np.append(own.sum(axis=0), len(own))
    return total


def moved(centroids: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The centroids at the mean of their vectors, rounded down; those without vectors stay."""
    return np.array([[int(s) // int(n) for s in own] if n else old for old, (*own, n) in zip(centroids, total)], np.int64).reshape(centroids.shape)


def place_pivots(sample: np.ndarray, starts: np.ndarray) -> Pivots:
    """Pivots where centroids that start from ``starts`` end up on a sample: a bound is tightest near its pivots."""
    centroids = starts
    for _ in range(ROUNDS if len(sample) else 0):
        cluster, _, _ = nearest(sample, centroids, np.zeros((len(sample), len(centroids))))
        centroids = moved(centroids, sums(sample, cluster, len(centroids)))
    return Pivots(centroids)


def cluster(vectors: DataFrame, starts: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for each of ``vectors`` (vec_id, x), and the centroids after ``rounds`` rounds.

    ``x`` is an integer vector as long as the ``starts``, the first centroids, of which there is at least one. In each
    round a vector belongs to its nearest centroid, of equally near ones to the first; then each centroid moves to the
    mean of its vectors, rounded down, or stays if it has none. ``distance`` is squared. Repeated rows count each.
    """
    dimension, centroids = starts.shape[1], starts
    share = int(1_000_000 * min(1.0, PIVOT_SAMPLE / max(1, vectors.count())))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("x").toArrow().combine_chunks()
    pivots = place_pivots(sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, dimension).astype(np.int64), starts)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivots.distances(matrix(batch, "x", dimension).astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float64()))], ["vec_id", "x", "near"])

    kind = dict(vectors.dtypes)["vec_id"]
    rows = written(vectors.select("vec_id", "x").mapInArrow(measure, f"vec_id {kind}, x array<int>, near array<double>"), "measured-vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch, "x", dimension).astype(np.int64)
        return x, *nearest(x, centroids, pivots.bounds(matrix(batch, "near", len(pivots.points)), centroids))[:2]

    for _ in range(rounds):

        def shares(batches: Iterable[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimension + 1), np.int64)
            for batch in batches:
                x, cluster, _ = assigned(batch, centroids)
                total += sums(x, cluster, len(centroids))
            yield partial(total)

        before, centroids = centroids, moved(centroids, added(rows.select("x", "near"), shares, (len(centroids), dimension + 1), exact=True))
        if (before == centroids).all():
            break  # further rounds change nothing

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(finish, f"vec_id {kind}, cluster int, distance long"), centroids


def hashed_starts(vectors: DataFrame, k: int = CENTROIDS, salt: str = "3") -> np.ndarray:
    """The vectors with the ``k`` smallest hashes of salt and id, as first centroids; those without an id come last."""
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r["x"] for r in vectors.orderBy(order.asc_nulls_last(), "x").limit(k).collect()], np.int64)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and squared distance, with the sums of distances and a digest of the cluster's centroid.

    Null vectors, those of another length than ``DIMENSION``, and those with null, infinite or huge components are left out.
    """
    vectors = integers(load(spark, folder, "embeddings"), DIMENSION)
    starts = hashed_starts(vectors)
    if not len(starts):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    rows, centroids = cluster(vectors, starts)
    rows = written(rows, "clusters")
    inertia = {r["cluster"]: r["sum"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return rows.select(
        "vec_id", "cluster", "distance",
        F.get(F.lit([inertia.get(k, 0) for k in range(len(centroids))]).cast("array<long>"), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests), "cluster").alias("centroid_sha256"),
    )

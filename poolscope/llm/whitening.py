"""Whitening of embeddings: their principal components, scaled to variance one.

The components come from a QR factorisation of the centred vectors, not from their covariance, whose small eigenvalues
would lose half of their digits. Each pass adds up the products of all pairs of dimensions, takes the Cholesky factor
of these sums, and solves with it to make the rows' dimensions orthogonal. The first factor is taken with a small shift, so
it exists for dependent dimensions too; the next passes remove what the shift and rounding left. The product of the
factors is R, and its singular value decomposition gives the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.llm.text import load
from poolscope.llm.vectors import added, blocks, integers, matrix, partial
from poolscope.session import written

OFFSET = 100_000
COMPONENTS = 8
PASSES = 3

# Components whose spread is below this share of the largest one's are rounding errors of dependent dimensions.
SMALLEST_SPREAD = 1e-10


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular R with R'R = ``gram``, which is shifted if asked for or if it has no factor otherwise."""
    shift = 2 * len(gram) * np.finfo(float).eps * np.trace(gram) * np.eye(len(gram))
    try:
        return np.linalg.cholesky(gram + shift * shifted).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift).T


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums``; ``directions`` has a component in each column, of variance ``variances``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x`` minus the sums: n times the centred vectors, exactly."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def gram(rows: DataFrame, dimension: int, change: object, width: int) -> np.ndarray:
    """The sums over all ``rows`` of the products of each two of the ``width`` columns that ``change`` makes of x."""

    def shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for x in blocks(batches, "x", dimension):
            changed = change(x)
            total += changed.T @ changed
        yield partial(total)

    return added(rows, shares, (width, width))


def fit(rows: DataFrame, dimension: int, components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions of largest variance of ``rows`` (x); fewer where the vectors vary in fewer directions."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, dimension + 1), np.int64)
        for x in blocks(batches, "x", dimension):
            total += np.append(x.sum(axis=0), len(x))
        yield partial(total)

    *sums_, n = added(rows, sums, (1, dimension + 1), exact=True)[0]
    found = Whitening(n, np.array(sums_, np.int64))
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        part = found.centred(x)
        for factor in factors:
            part = solve(part, factor)
        return part

    product = np.eye(dimension)
    for k in range(PASSES if n else 0):
        products = gram(rows, dimension, orthogonal, dimension)
        if not np.trace(products):
            return found  # all vectors are equal
        factors.append(cholesky(products, shifted=k == 0))
        product = factors[-1] @ product
    if not n:
        return found
    _, spread, directions = np.linalg.svd(product)
    used = min(components, int((spread > SMALLEST_SPREAD * spread[0]).sum()))
    found.directions, found.variances, found.explained = directions[:used].T, spread[:used] ** 2 / n, spread[:used] ** 2 / (spread**2).sum()
    with_ones = gram(rows, dimension, lambda x: np.column_stack([found.whitened(x), np.ones(len(x))]), used + 1) / n
    covariance = with_ones[:used, :used] - np.outer(with_ones[-1, :used], with_ones[-1, :used])
    found.identity_error = float(np.abs(covariance - np.eye(used)).max())
    return found


def squares(x: np.ndarray) -> list[Decimal]:
    """The exact sum of squares of each row. Halves of the numbers are squared apart, so no product overflows."""
    high, low = x >> 30, x & (2**30 - 1)
    sums = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * (low >> 15)).sum(axis=1), (low * (low & (2**15 - 1))).sum(axis=1))
    return [Decimal((int(a) << 60) + (int(b) << 31) + (int(c) << 15) + int(d)) for a, b, c, d in zip(*sums)]


def whiten(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> tuple[DataFrame, Whitening]:
    """(vec_id, deviation, whitened) for each usable row of ``vectors`` (vec_id and ``vector``), and what was fitted.

    ``whitened`` has the components by falling variance. ``deviation`` is the exact squared distance to the mean, times
    the squared number of vectors. Left out are null vectors, those with null, infinite or huge (``LARGEST``) components,
    and those of another length than most (of lengths equally frequent, the larger counts). Rows that repeat an id count
    each. Without any variance ``whitened`` is empty.
    """
    size = vectors.groupBy(F.size(vector).alias("size")).count().where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    dimension = size["size"] if size else 1
    rows = written(integers(vectors, dimension, vector, OFFSET), "integer-vectors")
    found = fit(rows, dimension, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "x", dimension).astype(np.int64)
            whitened = list(found.whitened(x)) if len(found.variances) else [[]] * len(x)
            columns = [batch["vec_id"], pa.array(squares(found.deviations(x)), pa.decimal128(38, 0)), pa.array(whitened, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(project, f"vec_id {dict(vectors.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>"), found


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's components, a row each, with what they explain and how far they are from uncorrelated.

    ``deviation`` is null where it doesn't fit into a long, which takes millions of vectors; ``exact_deviation`` has it always.
    """
    rows, found = whiten(load(spark, folder, "embeddings"))
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.lit(found.explained.tolist()) if len(found.explained) else F.array().cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(found.identity_error).alias("identity_error"), F.col("deviation").alias("exact_deviation"),
    )

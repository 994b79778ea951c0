"""Steps shared by the operators on embedding vectors: exact integers instead of floats, and sums over all tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024

# Components from this size on count as not finite: sums of their scaled squares wouldn't fit into a long.
LARGEST = 2**17


def integers(vectors: DataFrame, dimension: int, vector: str = "embedding", offset: int = 0) -> DataFrame:
    """(vec_id, x): ``floor(SCALE * component) + offset`` for each row whose vector has ``dimension`` finite components."""
    whole = f"size(v) = {dimension} and forall(v, c -> coalesce(abs(c) < {LARGEST}, false))"
    x = f"transform(v, c -> cast(floor({SCALE} * cast(c as double)) + {offset} as int)) as x"
    return vectors.select("vec_id", F.col(vector).alias("v")).where(whole).selectExpr("vec_id", x)


def matrix(batch: pa.RecordBatch, column: str, dimension: int) -> np.ndarray:
    """An array column without nulls as a matrix with one row for each row."""
    return batch[column].flatten().to_numpy().reshape(-1, dimension)


def partial(sums: np.ndarray) -> pa.RecordBatch:
    """A task's share of a matrix of sums, for :func:`added`."""
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(list(sums))], ["line", "sums"])


def added(rows: DataFrame, shares: object, shape: tuple[int, int], exact: bool = False) -> np.ndarray:
    """The sum of the matrices of ``shape`` that ``shares`` makes of the rows' Arrow batches, one for each task.

    Spark adds them up, so one number for each cell reaches the driver. ``exact`` sums are Python integers.
    """
    kind = "long" if exact else "double"
    cells = rows.mapInArrow(shares, f"line int, sums array<{kind}>").select("line", F.posexplode("sums").alias("at", "value"))
    total = np.zeros(shape, object if exact else float)
    for r in cells.groupBy("line", "at").agg(F.sum(F.col("value").cast("decimal(38,0)" if exact else "double")).alias("value")).collect():
        total[r["line"], r["at"]] = int(r["value"]) if exact else r["value"]
    return total


def blocks(batches: Iterable[pa.RecordBatch], column: str, dimension: int) -> Iterator[np.ndarray]:
    for batch in batches:
        yield matrix(batch, column, dimension).astype(np.int64)

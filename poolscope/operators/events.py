"""Selecting events by signature and keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_events(logs: DataFrame, topics: Sequence[bytes], emitter: bytes | None = None) -> DataFrame:
    """Logs whose signature (``topic1``) is one of ``topics``, optionally from one contract.

    Binary equality against literals is pushed into the Parquet scan.
    """
    cond = F.col("topic1").isin(*[F.lit(t) for t in topics]) if len(topics) > 1 else F.col("topic1") == F.lit(topics[0])
    if emitter is not None:
        cond = cond & (F.col("contract_address") == F.lit(emitter))
    return logs.filter(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]) -> DataFrame:
    """The row with the highest ``order`` tuple for each key.

    Planned as a rank-limited window: Spark keeps only the top row per key in
    each task before the shuffle (``WindowGroupLimit``), so a hot key sends at
    most one row per task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if isinstance(c, str) else c.desc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")

"""Streaming state over pools: latest fund values, first-seen investors and daily flows.

Each job is a streaming aggregation whose state lives in the checkpoint. The
current table is read from that state, so its cost follows the number of keys
and not the stream's age. Events are kept for every contract that emits them and cut to the
pools when the result is read, so a pool counts in full from its registration
on, however late that is known. Because the aggregates are maxima or minima of monotone values,
rereading a batch after a restart cannot change the result, and late or
out-of-order rows can never replace a newer value with an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.binary import hex_text
from poolscope.operators.pools import decode_words, of_pools, pool_transactions, successful_pools, value_words
from poolscope.plans.tvl import flow_counts


def run_update_stream(aggregated: DataFrame, checkpoint: str, available_now: bool = True):
    """Start a stream that keeps ``aggregated`` current in its state; :func:`current` reads it."""
    writer = aggregated.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current(spark: SparkSession, aggregated: DataFrame, checkpoint: str) -> DataFrame:
    """The aggregates after the last finished batch, one row per key; none before the first batch.

    ``aggregated`` is the streaming aggregation: its keys first, then maxima,
    minima or counts, which the state holds as they are.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'").collect()
    if not operators:
        return spark.createDataFrame([], aggregated.schema)
    state = spark.read.format("statestore").option("operatorId", operators[0]["operatorId"]).load(checkpoint)
    n_keys = len(state.schema["key"].dataType)
    keys, values = (StructType(fields) for fields in (aggregated.schema.fields[:n_keys], aggregated.schema.fields[n_keys:]))
    return state.select(F.col("key").cast(keys).alias("key"), F.col("value").cast(values).alias("value")).select("key.*", "value.*")


def latest_value_aggregate(logs: DataFrame) -> DataFrame:
    """Per contract, the latest value event as a struct ordered by ``(block_number, index)``, its value not yet decoded."""
    return value_words(logs).groupBy("fund_address").agg(
        F.max(F.struct("block_number", "index", "block_time", "word")).alias("latest")
    )


def pools_latest_values(latest: DataFrame, fund_creations: DataFrame) -> DataFrame:
    """Decoded latest value of each pool."""
    of_each_pool = of_pools(latest, successful_pools(fund_creations))
    return decode_words(of_each_pool.select("fund_address", "latest.*")).select(
        hex_text("fund_address").alias("fund_address"), "block_number", "index", "block_time", "fund_value"
    )


def first_seen_aggregate(txs: DataFrame, fund_creations: DataFrame) -> DataFrame:
    """Per account, its earliest pool transaction time and earliest ``(block_number, index)`` with the pool."""
    pool_txs = pool_transactions(txs, successful_pools(fund_creations))
    return pool_txs.groupBy("account").agg(
        F.min("block_time").alias("first_time"),
        F.min(F.struct("block_number", "index", "fund_address")).alias("first_tx"),
    )


def earliest_of(found: DataFrame) -> DataFrame:
    """First-seen row per account from partial aggregates, of which an account may have several."""
    earliest = found.groupBy("account").agg(F.min("first_time").alias("first_time"), F.min("first_tx").alias("first_tx"))
    return earliest.select(
        hex_text("account").alias("account"),
        "first_time",
        F.to_date("first_time").alias("first_day"),
        hex_text(F.col("first_tx.fund_address")).alias("first_pool"),
    )


def pool_flow_aggregate(logs: DataFrame) -> DataFrame:
    """Per contract and UTC day, distinct deposit and withdrawal events so far.

    The same aggregation as the batch report; on a stream, repeats are
    dropped by ``(block_number, index)`` in streaming state before counting,
    so a copy arriving in a later batch is not counted again.
    """
    return flow_counts(logs)


def pools_flows(flows: DataFrame, fund_creations: DataFrame) -> DataFrame:
    """Counts per pool and day."""
    return of_pools(flows, successful_pools(fund_creations)).select(
        hex_text("fund_address").alias("fund_address"), "day", "deposits", "withdrawals"
    )

"""Transactions in USD, and checks of decoded flows against the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import decode_words, of_pools, successful_pools, value_words
from poolscope.plans.flows import distinct_flows

# Units of the native coin's smallest part in one coin.
NATIVE_UNITS = 1e18


def last_prices(usd_quotes: DataFrame, minutes: DataFrame, symbol: str) -> DataFrame:
    """(minute, price_minute, price_usd) for each of ``minutes`` (minute): the last usable quote of ``symbol`` up to then.

    Minutes are looked up within their day. The last quote of each day carries on to the days after it.
    """
    usable = (F.col("symbol") == symbol) & (F.col("price") > 0) & (F.col("price") < float("inf"))
    quotes = usd_quotes.filter(usable).groupBy("minute").agg(F.min("price").alias("price"))
    quote = F.struct(F.col("minute").alias("price_minute"), F.col("price").alias("price_usd"))
    points = quotes.select("minute", quote.alias("quote"), F.lit(False).alias("asked")).unionByName(
        minutes.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    points = points.withColumn("day", F.to_date("minute"))
    closes = points.groupBy("day").agg(F.max("quote").alias("close"))
    before = F.last("close", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))  # one row a day
    found = points.withColumn("quote", F.last("quote", ignorenulls=True).over(Window.partitionBy("day").orderBy("minute")))
    found = found.filter("asked").join(closes.select("day", before.alias("carried")), "day")
    return found.withColumn("quote", F.coalesce("quote", "carried")).select("minute", "quote.*")


def transaction_usd_values(chain_txs: DataFrame, usd_quotes: DataFrame, symbol: str) -> DataFrame:
    """What each transaction moved and cost in fees, in USD at the native coin's last known price."""
    txs = chain_txs.dropDuplicates(["hash"]).withColumn("minute", F.date_trunc("minute", "block_time"))
    prices = last_prices(usd_quotes, chain_txs.select(F.date_trunc("minute", "block_time").alias("minute")), symbol)
    fee = F.col("gas_used").cast("double") * F.col("gas_price").cast("double") / NATIVE_UNITS
    moved = F.when(F.col("success"), F.col("value").cast("double") / NATIVE_UNITS).otherwise(0.0)
    return txs.join(small_side(prices), "minute", "left").select(
        hex_text("hash").alias("hash"), hex_text("from").alias("from"), hex_text("to").alias("to"), "block_time", "success",
        "price_minute", "price_usd", (moved * F.col("price_usd")).alias("value_usd"), (fee * F.col("price_usd")).alias("fee_usd"),
    )


def reconcile_flows(fund_creations: DataFrame, event_logs: DataFrame, fund_flows: DataFrame) -> DataFrame:
    """Deposits and withdrawals on which raw events and decoded flows disagree, with the first problem that applies."""
    pools, at = successful_pools(fund_creations), ["block_number", "index"]
    events = decode_words(of_pools(value_words(event_logs, "tx_hash"), pools)).dropDuplicates(at)
    events = events.select(*at, F.struct("fund_address", "kind", "tx_hash", "block_time").alias("event"), F.col("fund_value").isNull().alias("unreadable"))
    flows = of_pools(distinct_flows(fund_flows).withColumnRenamed("contract_address", "fund_address"), pools).select(
        F.col("evt_block_number").alias("block_number"), F.col("evt_index").alias("index"),
        F.struct(
            "fund_address", F.when(F.col("is_deposit"), "deposit").otherwise("withdrawal").alias("kind"),
            F.col("evt_tx_hash").alias("tx_hash"), F.col("evt_block_time").alias("block_time"),
        ).alias("flow"),
    )
    problem = (
        F.when(F.col("event").isNull(), "missing_event")
        .when(F.col("flow").isNull() & F.col("unreadable"), "unreadable_event")
        .when(F.col("flow").isNull(), "missing_flow")
        .when(F.col("event") != F.col("flow"), "different")
    )
    either = lambda name: F.when(F.col("event").isNull(), F.col(f"flow.{name}")).otherwise(F.col(f"event.{name}"))
    return events.join(flows, at, "full").withColumn("problem", problem).filter("problem is not null").select(
        "block_number", "index", "problem", hex_text(either("fund_address")).alias("fund_address"),
        either("block_time").alias("block_time"), either("kind").alias("kind"),
    )

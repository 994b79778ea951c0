"""Pool activity: transactions and investors per pool and day, and pools that have gone quiet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.operators.calendar import timestamp_lit
from poolscope.operators.pools import pool_transactions, successful_pools, value_events
from poolscope.plans.tvl import latest_values

# A pool with no successful transaction for this many days counts as dormant.
DORMANT_AFTER_DAYS = 30


def pool_activity_daily(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Per pool and UTC day: ``transactions`` (distinct hashes) and ``active_investors`` (distinct senders).

    Rows equal in hash are copies, so transactions are deduplicated by hash
    first (a shuffle spread evenly over hashes) and then counted plainly; the
    one distinct count combines map-side on (pool, day, account), so a busy
    pool or day is spread over many tasks.
    """
    txs = pool_transactions(chain_txs, successful_pools(fund_creations)).dropDuplicates(["hash"])
    counts = txs.groupBy("fund_address", "day").agg(
        F.count("*").alias("transactions"), F.count_distinct("account").alias("active_investors")
    )
    return counts.select(hex_text("fund_address").alias("fund_address"), "day", "transactions", "active_investors")


def dormant_pools(
    fund_creations: DataFrame,
    chain_txs: DataFrame,
    event_logs: DataFrame,
    as_of: dt.datetime,
    idle_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Pools without a successful transaction in the ``idle_days`` days before ``as_of``.

    Columns: ``fund_address, last_transaction_at`` (NULL if the pool never had
    one), ``days_idle`` (UTC days from that transaction's day to the as-of
    day) and ``fund_value``, the value in the pool's latest value event before
    ``as_of`` (NULL if none). Only rows before ``as_of`` count; both bounds are
    literals, so they reach the Parquet scans. Every input is reduced to one
    row per pool before the joins.
    """
    end = timestamp_lit(as_of)
    cutoff = timestamp_lit(as_of - dt.timedelta(days=idle_days))
    pools = successful_pools(fund_creations)
    txs = pool_transactions(chain_txs.filter(F.col("block_time") < end), pools)
    last_tx = txs.groupBy("fund_address").agg(F.max("block_time").alias("last_transaction_at"))
    latest = latest_values(value_events(event_logs.filter(F.col("block_time") < end), pools)).select(
        "fund_address", "fund_value"
    )
    state = pools.join(last_tx, "fund_address", "left").join(latest, "fund_address", "left")
    quiet = state.filter(F.col("last_transaction_at").isNull() | (F.col("last_transaction_at") < cutoff))
    return quiet.select(
        hex_text("fund_address").alias("fund_address"),
        "last_transaction_at",
        F.datediff(F.lit(as_of.date()), F.to_date("last_transaction_at")).alias("days_idle"),
        "fund_value",
    )


def pool_overview(fund_creations: DataFrame, chain_txs: DataFrame, event_logs: DataFrame) -> DataFrame:
    """One row per successfully created pool, for a dashboard's pool table.

    Columns: ``fund_address, fund_name, fund_symbol, manager, created_at,
    investors, transactions, last_transaction_at, fund_value, valued_at``.
    Name, symbol and manager are the lowest non-null values over the pool's
    successful creation rows and ``created_at`` the earliest of their block
    times. ``investors`` and ``transactions`` count distinct senders and
    hashes of successful transactions to the pool (0 if none);
    ``fund_value`` and ``valued_at`` come from the pool's latest value event
    (NULL if none). Every input is reduced to one row per pool before the
    joins, so the joins move only per-pool rows.
    """
    created = (
        fund_creations.filter(F.col("call_success") & F.col("output_0").isNotNull())
        .groupBy(F.col("output_0").alias("fund_address"))
        .agg(
            F.min("_fundName").alias("fund_name"),
            F.min("_fundSymbol").alias("fund_symbol"),
            F.min("_manager").alias("manager"),
            F.min("call_block_time").alias("created_at"),
        )
    )
    pools = successful_pools(fund_creations)
    txs = pool_transactions(chain_txs, pools).dropDuplicates(["hash"])
    activity = txs.groupBy("fund_address").agg(
        F.count_distinct("account").alias("investors"),
        F.count("*").alias("transactions"),
        F.max("block_time").alias("last_transaction_at"),
    )
    latest = latest_values(value_events(event_logs, pools)).select(
        "fund_address", "fund_value", F.col("block_time").alias("valued_at")
    )
    overview = created.join(activity, "fund_address", "left").join(latest, "fund_address", "left")
    return overview.select(
        hex_text("fund_address").alias("fund_address"),
        "fund_name",
        "fund_symbol",
        hex_text("manager").alias("manager"),
        "created_at",
        F.coalesce("investors", F.lit(0)).cast("long").alias("investors"),
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        "last_transaction_at",
        "fund_value",
        "valued_at",
    )

"""Per-manager view of the pools: how many, how much value, how many investors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text, scaled_raw
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import pool_managers, pool_transactions, successful_pools
from poolscope.plans.tvl import latest_values, pool_value_events


def manager_summary(fund_creations: DataFrame, chain_txs: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Per manager: ``pools``, ``pools_valued``, ``tvl`` and ``investors``.

    ``pools`` counts the manager's successfully created pools; ``pools_valued``
    those whose latest value event carries a value, and ``tvl`` sums those
    values (NULL if none). ``investors`` counts the distinct accounts that sent
    a successful transaction to any of the manager's pools (0 if none). The
    pool-to-manager lookup has one row per pool and is broadcast under the
    measured bound; the distinct count shuffles on (manager, account), so a
    manager with many pools is spread over many tasks.
    """
    managers = pool_managers(fund_creations)
    latest = latest_values(pool_value_events(fund_creations, event_logs)).select("fund_address", "raw_value")
    values = (
        managers.join(latest, "fund_address", "left")
        .groupBy("manager")
        .agg(
            F.count("*").alias("pools"),
            F.count("raw_value").alias("pools_valued"),
            scaled_raw(F.sum("raw_value")).alias("tvl"),
        )
    )
    txs = pool_transactions(chain_txs, successful_pools(fund_creations))
    investors = (
        txs.join(small_side(managers), "fund_address")
        .groupBy("manager")
        .agg(F.count_distinct("account").alias("investors"))
    )
    return values.join(investors, "manager", "left").select(
        hex_text("manager").alias("manager"),
        "pools",
        "pools_valued",
        "tvl",
        F.coalesce("investors", F.lit(0)).cast("long").alias("investors"),
    )

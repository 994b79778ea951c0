"""LP farm registrations: which LP token each farm id stands for, and its price.

The farm contract announces each new farm id with a registration event whose
``topic2`` is the id and whose ``topic3`` holds the LP token's address in its
last 20 bytes. Other contracts emit the same signature; only the farm's own
registrations supply tokens. An id registered again maps to its latest token.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.config import FARM_ADDRESS, FARM_TOPIC
from poolscope.functions.binary import address_tail, hex_text
from poolscope.operators.events import select_events
from poolscope.plans.pricing import lp_prices_binary, pair_state_binary

_ORDER = ["block_number", "index"]


def farm_events(event_logs: DataFrame) -> DataFrame:
    """The farm contract's registration events, one row per ``(block_number, index)``."""
    return select_events(event_logs, [FARM_TOPIC], emitter=FARM_ADDRESS).dropDuplicates(_ORDER)


def events_by_signature(event_logs: DataFrame) -> DataFrame:
    """The farm contract's LP-token registrations: ``block_number, index, block_time, topic2, topic3``."""
    return farm_events(event_logs).select(
        "block_number", "index", "block_time", hex_text("topic2").alias("topic2"), hex_text("topic3").alias("topic3")
    )


def farm_registry(event_logs: DataFrame) -> DataFrame:
    """Every registration by the farm contract: ``pool_id, lp_token_address, block_number, index``."""
    return farm_events(event_logs).select(
        hex_text("topic2").alias("pool_id"),
        hex_text(address_tail("topic3")).alias("lp_token_address"),
        "block_number",
        "index",
    )


def farm_token_changes(event_logs: DataFrame) -> DataFrame:
    """Registrations by the farm contract that change the LP token of an already registered id.

    Columns: ``pool_id, block_number, index, block_time, previous_lp_token,
    lp_token_address``. The window holds one farm id's registrations, a
    handful per id; a repeat of the same token is not a change.
    """
    regs = farm_events(event_logs).select(
        F.col("topic2").alias("pool_id"), "block_number", "index", "block_time",
        address_tail("topic3").alias("lp_token"),
    )
    w = Window.partitionBy("pool_id").orderBy(*_ORDER)
    with_previous = regs.withColumn("previous", F.lag("lp_token").over(w)).withColumn(
        "is_first", F.row_number().over(w) == 1
    )
    changed = with_previous.filter(~F.col("is_first") & ~F.col("previous").eqNullSafe(F.col("lp_token")))
    return changed.select(
        hex_text("pool_id").alias("pool_id"),
        "block_number",
        "index",
        "block_time",
        hex_text("previous").alias("previous_lp_token"),
        hex_text("lp_token").alias("lp_token_address"),
    )


def farm_lookup_binary(event_logs: DataFrame) -> DataFrame:
    """``pool_id`` (32-byte id) and ``lp_token`` (20 bytes or NULL) for every registered id.

    Requested ids are the ids of registrations by any emitter; the token comes
    from the farm's latest registration of the id. Both come from one read of
    the logs: grouping the registrations by id gives the ids, and the largest
    ``(block_number, index, token)`` among the farm's own rows of a group
    gives its latest token (copies of a row change nothing). The groups hold
    registration events only, a handful per id.
    """
    regs = select_events(event_logs, [FARM_TOPIC])
    by_farm = F.col("contract_address") == F.lit(FARM_ADDRESS)
    latest = F.max(F.when(by_farm, F.struct(*_ORDER, address_tail("topic3").alias("lp_token"))))
    return regs.groupBy(F.col("topic2").alias("pool_id")).agg(latest.alias("_latest")).select(
        "pool_id", F.col("_latest.lp_token").alias("lp_token")
    )


def farm_pool_lookup(event_logs: DataFrame) -> DataFrame:
    """Each farm id with the LP token registered under it by the farm contract (NULL if none)."""
    return farm_lookup_binary(event_logs).select(
        hex_text("pool_id").alias("pool_id"), hex_text("lp_token").alias("lp_token_address")
    )


def farm_lp_prices(
    event_logs: DataFrame,
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Fair USD price of the LP token behind each farm id (NULL if no token, not a pair, or unpriced)."""
    lookup = farm_lookup_binary(event_logs)
    state = pair_state_binary(dex_pairs, token_assets, usd_quotes, supply_calls, reserve_syncs, event_logs, as_of)
    prices = lp_prices_binary(state)
    joined = lookup.join(prices, lookup["lp_token"] == prices["pair"], "left")
    return joined.select(
        hex_text("pool_id").alias("pool_id"), hex_text("lp_token").alias("lp_token_address"), "lp_token_price"
    )

"""The set of pools, their transactions and their value events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.config import DEPOSIT_TOPIC, DEPOSIT_VALUE_WORD, WITHDRAWAL_TOPIC, WITHDRAWAL_VALUE_WORD
from poolscope.functions.binary import payload_word, scaled_raw, uint256_raw
from poolscope.functions.timecols import utc_day
from poolscope.operators.events import select_events
from poolscope.operators.lookup import small_side


def successful_pools(fund_creations: DataFrame) -> DataFrame:
    """``fund_address``: distinct non-null addresses of successfully created pools (binary)."""
    return (
        fund_creations.filter(F.col("call_success") & F.col("output_0").isNotNull())
        .select(F.col("output_0").alias("fund_address"))
        .distinct()
    )


def pool_managers(fund_creations: DataFrame) -> DataFrame:
    """``fund_address, manager`` (binary): each pool's manager, the lowest if repeated creations disagree."""
    return (
        fund_creations.filter(F.col("call_success") & F.col("output_0").isNotNull())
        .groupBy(F.col("output_0").alias("fund_address"))
        .agg(F.min("_manager").alias("manager"))
    )


def pool_transactions(chain_txs: DataFrame, pools: DataFrame) -> DataFrame:
    """Successful transactions sent to a pool, with ``account`` = sender and ``day`` = UTC date.

    A semi join on ``to``: each transaction appears as often as in the input,
    never multiplied by repeated pool rows. The pool set (one address per
    pool) is broadcast when its counted size allows, so the transactions are
    filtered where they are read, with no shuffle; above the bound both sides
    shuffle on the address and adaptive skew handling splits hot pools.
    """
    txs = chain_txs.filter(F.col("success") & F.col("to").isNotNull())
    return txs.join(small_side(pools), txs["to"] == pools["fund_address"], "left_semi").select(
        "hash",
        F.col("from").alias("account"),
        F.col("to").alias("fund_address"),
        "block_number",
        "index",
        "block_time",
        utc_day("block_time").alias("day"),
    )


def value_words(event_logs: DataFrame, *more: str) -> DataFrame:
    """Deposit and withdrawal events of any contract, with the payload word that holds the fund value and columns ``more``."""
    logs = select_events(event_logs, [DEPOSIT_TOPIC, WITHDRAWAL_TOPIC])
    is_deposit = F.col("topic1") == F.lit(DEPOSIT_TOPIC)
    return logs.select(
        F.col("contract_address").alias("fund_address"),
        "block_number",
        "index",
        "block_time",
        utc_day("block_time").alias("day"),
        F.when(is_deposit, F.lit("deposit")).otherwise(F.lit("withdrawal")).alias("kind"),
        F.when(is_deposit, payload_word("data", DEPOSIT_VALUE_WORD))
        .otherwise(payload_word("data", WITHDRAWAL_VALUE_WORD))
        .alias("word"),
        *more,
    )


def of_pools(rows: DataFrame, pools: DataFrame) -> DataFrame:
    """The rows whose ``fund_address`` is a pool."""
    return rows.join(small_side(pools), "fund_address", "left_semi")


def decode_words(words: DataFrame) -> DataFrame:
    """``words`` with ``raw_value`` and ``fund_value`` in place of the payload word."""
    return words.withColumn("raw_value", uint256_raw(F.col("word"))).withColumn("fund_value", scaled_raw("raw_value")).drop("word")


def value_events(event_logs: DataFrame, pools: DataFrame) -> DataFrame:
    """Deposit and withdrawal events of pools with their decoded fund value.

    One scan of the logs serves both signatures; the payload word is chosen
    per row; the pool set is broadcast under the same bound as in
    ``pool_transactions``. Columns: ``fund_address``, ``block_number``, ``index``,
    ``block_time``, ``day``, ``kind``, ``fund_value`` (decimal(38,18), NULL
    when the payload is too short). Exact repeats are not removed here.
    """
    return decode_words(of_pools(value_words(event_logs), pools))

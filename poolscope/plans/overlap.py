"""Distinct investors over any days, from stored daily summaries, and pools that share their investors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import pool_transactions, successful_pools
from poolscope.session import written

# Size of the sketches of distinct accounts, as a power of two. Their error is 0.8% at one standard deviation.
SKETCH_SIZE = 14

# Summaries are kept of each day and of blocks of 2, 4, ... days up to 2 to this power.
LARGEST_BLOCK = 10

# Pools are compared in at least so many blocks, with about so many investors in each; one with more than LARGEST_POOL is in none.
BLOCKS = 8
BLOCK_INVESTORS = 1_000_000
LARGEST_POOL = 50_000

# Shared investors counted together in a task.
PAIRS_AT_ONCE = 4_000_000


def daily_summaries(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """(size, block, accounts): a sketch of the distinct investors of each block of ``size`` days, the first at day 0 of 1970.

    Sketches of larger blocks are merged from the days' own, so each transaction is summarised once.
    """
    txs = pool_transactions(chain_txs, successful_pools(fund_creations))
    days = written(txs.groupBy(F.unix_date("day").alias("day")).agg(F.hll_sketch_agg("account", F.lit(SKETCH_SIZE)).alias("accounts")), "investor-days")
    sizes = F.explode(F.array(*[F.lit(2**k) for k in range(LARGEST_BLOCK + 1)])).alias("size")
    blocks = days.select("day", "accounts", sizes).withColumn("block", F.floor(F.col("day") / F.col("size")).cast("int"))
    return blocks.groupBy("size", "block").agg(F.hll_union_agg("accounts").alias("accounts"))


def range_blocks(first: int, last: int) -> list[tuple[int, int]]:
    """The fewest (size, block) that make up the days from ``first`` to ``last``: at most two of each size, but for the largest."""
    found = []
    while first <= last:
        size = min(first & -first or 2**LARGEST_BLOCK, 2**LARGEST_BLOCK)
        while first + size - 1 > last:
            size //= 2
        found.append((size, first // size))
        first += size
    return found


def investors_by_range(spark: SparkSession, summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """About how many distinct investors each range of days has, from ``summaries`` alone; both days of a range belong to it."""
    start = dt.date(1970, 1, 1)
    asked = [(first, last, range_blocks((first - start).days, (last - start).days)) for first, last in sorted(set(ranges))]
    table = spark.createDataFrame(asked, "first_day date, last_day date, blocks array<struct<size:int,block:int>>")
    found = table.select("first_day", "last_day", F.explode_outer("blocks").alias("at")).select("first_day", "last_day", "at.*")
    found = found.join(summaries, ["size", "block"], "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("accounts").alias("accounts"))
    return found.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("accounts"), F.lit(0)).cast("long").alias("investors_approx"))


def similar_in_blocks(table: pa.Table, min_similarity: float) -> pa.Table:
    """Similar pools of two blocks: each pool of block ``one`` with each of block ``two``, or once each pair if that is the same."""
    block, one, two, investors = (table[name].to_numpy() for name in ("block", "one", "two", "investors"))
    lists = table["accounts"].combine_chunks()
    pool = np.repeat(np.arange(len(block)), pc.list_value_length(lists))
    coded = lists.flatten().dictionary_encode()
    account = coded.indices.to_numpy()
    first, second = np.flatnonzero((block == one)[pool]), np.flatnonzero((block == two)[pool])
    second = second[np.argsort(account[second], kind="stable")]
    start = np.searchsorted(account[second], np.arange(len(coded.dictionary) + 1))
    # A member of the first block meets the ``n`` pools of the second that its account is in. A pool's members are counted together.
    n = np.diff(start)[account[first]]
    work = np.bincount(pool[first], n, len(block)).astype(np.int64)
    step = ((np.cumsum(work) - work) // PAIRS_AT_ONCE)[pool[first]]
    found = [np.zeros((3, 0), np.int64)]
    for own in np.split(np.arange(len(first)), np.flatnonzero(np.diff(step)) + 1):
        met = np.arange(n[own].sum()) + np.repeat(start[account[first[own]]] - np.cumsum(n[own]) + n[own], n[own])
        pairs, shared = np.unique(np.repeat(pool[first[own]], n[own]) * len(block) + pool[second[met]], return_counts=True)
        a, b = np.divmod(pairs, len(block))
        similar = (shared / (investors[a] + investors[b] - shared) >= min_similarity) & ((one[a] != two[a]) | (a < b))
        found.append(np.stack([a, b, shared])[:, similar])
    a, b, shared = np.concatenate(found, axis=1)
    names = table["fund_address"]
    return pa.table({"one": names.take(pa.array(a)), "two": names.take(pa.array(b)), "both": investors[a] + investors[b], "shared_investors": shared})


def similar_pools(fund_creations: DataFrame, chain_txs: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of pools with at least ``min_similarity`` shared investors among all of both.

    A few accounts invest in most pools, so nearly all pairs share someone. Pools are therefore dealt into blocks, and each
    two blocks are compared in one task, which only returns similar pairs. Every investor is sent once for each block;
    there are more than BLOCKS of them only from BLOCKS * BLOCK_INVESTORS investors on. The few pools too large for a block
    are joined by account with those that are large enough to be similar.
    """
    members = written(pool_transactions(chain_txs, successful_pools(fund_creations)).select("fund_address", "account").distinct(), "pool-investors")
    sizes = written(members.groupBy("fund_address").agg(F.count("*").alias("investors")), "pool-sizes")
    members = members.join(small_side(sizes), "fund_address")

    blocks = max(BLOCKS, (sizes.agg(F.sum("investors")).first()[0] or 0) // BLOCK_INVESTORS)
    pools = members.where(F.col("investors") <= LARGEST_POOL).groupBy("fund_address", "investors").agg(F.collect_list("account").alias("accounts"))
    pools = pools.select("*", F.pmod(F.xxhash64("fund_address"), F.lit(blocks)).alias("block"))
    pools = pools.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = pools.select("fund_address", "investors", "accounts", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    schema = "one binary, two binary, both long, shared_investors long"
    similar = dealt.groupBy("one", "two").applyInArrow(lambda table: similar_in_blocks(table, min_similarity), schema)

    large = members.where(F.col("investors") > LARGEST_POOL).select("account", F.col("fund_address").alias("one"), F.col("investors").alias("more"))
    other = members.where(F.col("investors") >= min_similarity * LARGEST_POOL).select("account", F.col("fund_address").alias("two"), "investors")
    once = (F.col("investors") < F.col("more")) | (F.col("investors") == F.col("more")) & (F.col("one") < F.col("two"))
    pairs = large.join(other, "account").where(once & (F.col("investors") >= min_similarity * F.col("more")))
    pairs = pairs.groupBy("one", "two", (F.col("more") + F.col("investors")).alias("both")).agg(F.count("*").alias("shared_investors"))

    similarity = F.col("shared_investors") / (F.col("both") - F.col("shared_investors"))
    return similar.union(pairs).withColumn("similarity", similarity).where(F.col("similarity") >= min_similarity).select(
        hex_text(F.least("one", "two")).alias("pool_a"), hex_text(F.greatest("one", "two")).alias("pool_b"), "shared_investors", "similarity"
    )

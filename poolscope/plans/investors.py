"""Investor counts, first-seen cohorts and retention.

An investor is any account that sent a successful transaction to a pool;
nothing checks for a deposit, and managers count too. Only the sender and the
UTC day of the transaction matter.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope.config import APPROX_RSD, MONTH_DAYS, ONE_DAY_OFFSET, WEEK_DAYS
from poolscope.functions.binary import hex_text
from poolscope.functions.timecols import month_start
from poolscope.operators.calendar import day_calendar
from poolscope.operators.components import connected_components
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import pool_transactions, successful_pools
from poolscope.session import written


def pool_txs(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Successful transactions to pools (binary columns), repeats kept."""
    return pool_transactions(chain_txs, successful_pools(fund_creations))


def pool_transaction_report(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """The successful transactions sent to any pool, one row per distinct hash."""
    txs = pool_txs(fund_creations, chain_txs).dropDuplicates(["hash"])
    return txs.select(
        hex_text("hash").alias("hash"),
        hex_text("account").alias("account"),
        hex_text("fund_address").alias("fund_address"),
        "block_number",
        "index",
        "block_time",
        "day",
    )


def unique_investors(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """One row: number of distinct investors of all time."""
    return pool_txs(fund_creations, chain_txs).agg(F.count_distinct("account").alias("unique_investors"))


def investors_per_pool(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Distinct investors of each pool that has any, smallest first then by address.

    The distinct step shuffles on (pool, account), so a hot pool spreads over
    many tasks before its final count.
    """
    counts = pool_txs(fund_creations, chain_txs).groupBy("fund_address").agg(
        F.count_distinct("account").alias("investors_per_fund")
    )
    return counts.select(hex_text("fund_address").alias("fund_address"), "investors_per_fund").orderBy(
        "investors_per_fund", "fund_address"
    )


def investor_days(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Distinct (account, day) pairs of pool activity, all time."""
    return pool_txs(fund_creations, chain_txs).select(hex_text("account").alias("account"), "day").distinct()


def daily_active_investors(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Number of distinct accounts transacting with pools on each day."""
    return pool_txs(fund_creations, chain_txs).groupBy("day").agg(F.count_distinct("account").alias("active_investors"))


def _in_calendar(txs: DataFrame, start_date: dt.date, end: dt.date) -> DataFrame:
    return txs.filter((F.col("day") >= F.lit(start_date)) & (F.col("day") <= F.lit(end)))


def calendar_activity(
    spark: SparkSession, fund_creations: DataFrame, chain_txs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Each calendar day with its active accounts; an idle day appears once with a NULL account.

    Every transaction counts for its account and, in a second row, for its
    day; the calendar adds a row without activity for each day. One
    aggregation, which combines before its shuffle, then gives the distinct
    accounts and the days that nobody used.
    """
    end = as_of.date()
    txs = _in_calendar(pool_txs(fund_creations, chain_txs), start_date, end)
    for_account = F.struct("account", F.lit(False).alias("whole_day"), F.lit(True).alias("active"))
    for_day = F.struct(F.lit(None).cast("binary").alias("account"), F.lit(True).alias("whole_day"), F.lit(True).alias("active"))
    used = txs.select("day", F.inline(F.array(for_account, for_day)))
    calendar = day_calendar(spark, start_date, end).select(
        "day", F.lit(None).cast("binary").alias("account"), F.lit(True).alias("whole_day"), F.lit(False).alias("active")
    )
    found = used.unionByName(calendar).groupBy("day", "account", "whole_day").agg(F.max("active").alias("active"))
    return found.filter(~F.col("whole_day") | ~F.col("active")).select("day", hex_text("account").alias("account"))


def first_seen_binary(txs: DataFrame, start_date: dt.date, end: dt.date) -> DataFrame:
    """``account`` (binary), ``first_day``: earliest pool-transaction day inside the calendar."""
    return _in_calendar(txs, start_date, end).groupBy("account").agg(F.min("day").alias("first_day"))


def investor_first_seen(
    fund_creations: DataFrame, chain_txs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Earliest calendar day on which each account used a pool.

    Activity outside the calendar is ignored, so an account active before
    ``start_date`` is first seen on its first day inside it.
    """
    first = first_seen_binary(pool_txs(fund_creations, chain_txs), start_date, as_of.date())
    return first.select(hex_text("account").alias("account"), "first_day")


def daily_first_seen(spark: SparkSession, txs: DataFrame, start_date: dt.date, end: dt.date) -> DataFrame:
    """Per calendar day: ``day``, ``new`` (accounts first seen that day), ``active``, ``first_idle``.

    One grouping-sets aggregation over a single scan of the in-calendar pool
    transactions gives each account's first day and the set of active days;
    both fold into at most one row per day before the join to the calendar.
    ``first_idle`` is the earliest calendar day without any pool transaction
    (NULL if none), taken by a window over the calendar, whose size is its
    number of days.
    """
    per_key = (
        _in_calendar(txs, start_date, end)
        .groupingSets([["account"], ["day"]], "account", "day")
        .agg(F.min("day").alias("first_day"), F.grouping_id().alias("_set"))
    )
    is_account = F.col("_set") == 1
    per_day = per_key.groupBy(F.when(is_account, F.col("first_day")).otherwise(F.col("day")).alias("day")).agg(
        F.count(F.when(is_account, 1)).alias("new"), F.max((~is_account).cast("int")).alias("active")
    )
    calendar = day_calendar(spark, start_date, end).join(per_day, "day", "left")
    idle = F.col("active").isNull()
    return calendar.select(
        "day",
        F.coalesce("new", F.lit(0)).alias("new"),
        (~idle).alias("active"),
        F.min(F.when(idle, F.col("day"))).over(Window.partitionBy()).alias("first_idle"),
    )


def new_investors_daily(
    spark: SparkSession, fund_creations: DataFrame, chain_txs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Accounts first seen on each calendar day, newest day first.

    Days without a new account are absent, except the earliest calendar day
    with no pool transaction at all, which reports 0.
    """
    days = daily_first_seen(spark, pool_txs(fund_creations, chain_txs), start_date, as_of.date())
    reported = days.filter((F.col("new") > 0) | (F.col("day") == F.col("first_idle")))
    return reported.select("day", F.col("new").alias("count")).orderBy(F.col("day").desc())


def new_investor_windows(
    spark: SparkSession, fund_creations: DataFrame, chain_txs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Accounts first seen two days ago, in the last 7 days and in the last 30 days.

    One row if some account was first seen two days ago, or if that day is the
    earliest idle calendar day (then the first count is 0); otherwise no row.
    """
    end = as_of.date()
    days = daily_first_seen(spark, pool_txs(fund_creations, chain_txs), start_date, end)
    day, new = F.col("day"), F.col("new")
    one = F.lit(end - dt.timedelta(days=ONE_DAY_OFFSET))
    counts = days.agg(
        F.sum(F.when(day == one, new).otherwise(0)).cast("long").alias("total_investors_1d"),
        F.sum(F.when(day > F.lit(end - dt.timedelta(days=WEEK_DAYS)), new).otherwise(0)).cast("long").alias(
            "total_investors_7d"
        ),
        F.sum(F.when(day > F.lit(end - dt.timedelta(days=MONTH_DAYS)), new).otherwise(0)).cast("long").alias(
            "total_investors_30d"
        ),
        F.max(((day == one) & ((new > 0) | (day == F.col("first_idle")))).cast("int")).alias("_has_day"),
    )
    return counts.filter(F.col("_has_day") == 1).drop("_has_day")


def recent_cohort(
    fund_creations: DataFrame, chain_txs: DataFrame, start_date: dt.date, as_of: dt.datetime, n_days: int = WEEK_DAYS
) -> DataFrame:
    """Accounts whose first calendar day is within the last ``n_days`` days."""
    end = as_of.date()
    first = first_seen_binary(pool_txs(fund_creations, chain_txs), start_date, end)
    return first.filter(F.col("first_day") > F.lit(end - dt.timedelta(days=n_days))).select(
        hex_text("account").alias("account"), "first_day"
    )


def approx_distinct(col: str, rsd: float) -> Column:
    """Estimated distinct count of ``col`` with relative standard error at most ``rsd``.

    A DataSketches HLL sketch with ``2**lg_k`` buckets, the smallest with
    ``1.04 / sqrt(2**lg_k) <= rsd``. Partial sketches merge map-side like
    any aggregate. Unlike a dense HyperLogLog++ buffer, which takes all of
    its registers (about 22 KB at 1%) for every group in every task, this
    sketch starts as a short list of hashed values and grows with the
    group's cardinality: a group of a few accounts ships a few bytes, and
    small counts come out exact.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_unique_investors(fund_creations: DataFrame, chain_txs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """One row: HyperLogLog estimate of the distinct investors of all time."""
    return pool_txs(fund_creations, chain_txs).agg(approx_distinct("account", rsd).alias("unique_investors_approx"))


def approx_investors_per_pool(fund_creations: DataFrame, chain_txs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimate of each pool's distinct investors; the set of pools is exact.

    Sketches merge map-side, so no (pool, account) shuffle is needed.
    """
    est = pool_txs(fund_creations, chain_txs).groupBy("fund_address").agg(
        approx_distinct("account", rsd).alias("investors_approx")
    )
    return est.select(hex_text("fund_address").alias("fund_address"), "investors_approx")


def approx_daily_active_investors(fund_creations: DataFrame, chain_txs: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per day; the set of days is exact."""
    return pool_txs(fund_creations, chain_txs).groupBy("day").agg(
        approx_distinct("account", rsd).alias("active_investors_approx")
    )


def monthly_investor_cohorts(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Retention matrix: investors by first month (cohort), counted in each month they were active.

    One shuffle on account gathers each account's set of active months
    (at most one entry per month of history, combined map-side first); its
    smallest month is the cohort, and every month counts once per account.
    """
    months = pool_txs(fund_creations, chain_txs).groupBy("account").agg(
        F.collect_set(month_start("day")).alias("months")
    )
    cells = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("active_month"))
    return cells.groupBy("cohort", "active_month").agg(F.count("*").alias("investors"))


def investor_pool_counts(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Per investor: distinct pools used, first and last transaction time, distinct transactions.

    Rows equal in hash are copies, so the transactions are deduplicated by
    hash first (a shuffle spread evenly over hashes) and then counted plainly.
    That leaves one distinct count, which Spark plans as a map-side distinct
    on (account, pool) instead of expanding every row once per distinct count.
    """
    txs = pool_txs(fund_creations, chain_txs).dropDuplicates(["hash"])
    stats = txs.groupBy("account").agg(
        F.count_distinct("fund_address").alias("pools"),
        F.min("block_time").alias("first_time"),
        F.max("block_time").alias("last_time"),
        F.count("*").alias("transactions"),
    )
    return stats.select(hex_text("account").alias("account"), "pools", "first_time", "last_time", "transactions")


def investor_concentration(fund_creations: DataFrame, chain_txs: DataFrame, top_percent: int = 1) -> DataFrame:
    """Per pool, the share of its transactions sent by its busiest ``top_percent`` % of investors.

    Columns: ``fund_address, investors, transactions, top_investors,
    top_transactions, top_share``. ``top_investors`` is the busiest
    ``ceil(investors * top_percent / 100)`` accounts (at least one), ranked
    by their number of distinct transactions to the pool; accounts tied at
    the cut are interchangeable, so the sum ``top_transactions`` is exact.
    A share near 1 means a few accounts (often bots) drive the pool.

    Transactions are deduplicated by hash first (a shuffle on the hash,
    spread evenly), so the count per (pool, account) combines map-side and a
    single account holding a large part of all rows is never gathered in one
    task. Accounts then fold into a histogram per pool: how many accounts
    sent exactly ``n`` transactions. A pool with ``T`` transactions has at
    most ``sqrt(2T)`` distinct ``n``, so the ranking window per pool stays
    small however busy the pool is.
    """
    txs = pool_txs(fund_creations, chain_txs).dropDuplicates(["hash"])
    per_account = txs.groupBy("fund_address", "account").agg(F.count("*").alias("n"))
    histogram = per_account.groupBy("fund_address", "n").agg(F.count("*").alias("accounts"))
    pool = Window.partitionBy("fund_address")
    busiest_first = pool.orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.select(
        "fund_address",
        "n",
        "accounts",
        F.sum("accounts").over(pool).alias("investors"),
        (F.sum("accounts").over(busiest_first) - F.col("accounts")).alias("busier"),
    )
    cut = F.ceil(F.col("investors") * F.lit(top_percent) / F.lit(100))
    taken = F.greatest(F.lit(0), F.least(F.col("accounts"), cut - F.col("busier")))
    per_pool = ranked.groupBy("fund_address").agg(
        F.first("investors").alias("investors"),
        F.sum(F.col("n") * F.col("accounts")).alias("transactions"),
        F.first(cut).alias("top_investors"),
        F.sum(taken * F.col("n")).alias("top_transactions"),
    )
    return per_pool.select(
        hex_text("fund_address").alias("fund_address"),
        "investors",
        "transactions",
        F.col("top_investors").cast("long").alias("top_investors"),
        F.col("top_transactions").cast("long").alias("top_transactions"),
        (F.col("top_transactions") / F.col("transactions")).cast("double").alias("top_share"),
    )


def pool_new_investors_daily(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Per pool and UTC day, the accounts whose first transaction with that pool fell on that day.

    Columns: ``fund_address, day, new_investors``; days without a new
    investor are absent. The first day per (pool, account) is a minimum
    that combines map-side, and the count per (pool, day) combines map-side
    again, so a busy pool or account never gathers its rows in one task.
    """
    firsts = pool_txs(fund_creations, chain_txs).groupBy("fund_address", "account").agg(F.min("day").alias("day"))
    counts = firsts.groupBy("fund_address", "day").agg(F.count("*").alias("new_investors"))
    return counts.select(hex_text("fund_address").alias("fund_address"), "day", "new_investors")


def pool_monthly_retention(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Per pool and month: active investors, how many are new and how many stayed from the month before.

    Columns: ``fund_address, month`` (first day of the month), ``active``
    (distinct accounts transacting with the pool that month), ``new`` (those
    whose first month with the pool it is) and ``retained`` (those also
    active the calendar month before). One shuffle on (pool, account)
    gathers each account's set of active months with the pool, at most one
    entry per month of history and combined map-side first.
    """
    months = pool_txs(fund_creations, chain_txs).groupBy("fund_address", "account").agg(
        F.collect_set(month_start("day")).alias("months")
    )
    cells = months.select(
        "fund_address",
        F.array_min("months").alias("first_month"),
        "months",
        F.explode("months").alias("month"),
    )
    counts = cells.groupBy("fund_address", "month").agg(
        F.count("*").alias("active"),
        F.count(F.when(F.col("month") == F.col("first_month"), 1)).alias("new"),
        F.count(F.when(F.array_contains("months", F.add_months("month", -1)), 1)).alias("retained"),
    )
    return counts.select(hex_text("fund_address").alias("fund_address"), "month", "active", "new", "retained")


def linked_investors(fund_creations: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """Pool investors grouped by owner: those whose accounts sent native coins to one another, over any number of steps.

    Columns: ``account, group_id`` (the group's lowest address) and ``group_size``.
    """
    investors = written(pool_transactions(chain_txs, successful_pools(fund_creations)).select("account").distinct(), "investors")
    sent = chain_txs.filter(F.col("success") & (F.col("value") > 0)).select(F.col("from").alias("a"), F.col("to").alias("b"))
    links = sent.filter("a <> b")
    for end in ("a", "b"):
        links = links.join(small_side(investors.withColumnRenamed("account", end)), end, "left_semi")
    named = connected_components(links.distinct()).withColumnRenamed("node", "account")
    groups = investors.join(named, "account", "left").select("account", F.coalesce("component", "account").alias("group"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group").select(hex_text("account").alias("account"), hex_text("group").alias("group_id"), "group_size")

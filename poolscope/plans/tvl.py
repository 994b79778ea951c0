"""Total value locked (TVL): latest, daily and per-manager fund values of the pools.

A pool reports its fund value (a snapshot, not a flow) in every deposit and
withdrawal event. The latest report of a pool is its current value; on a day
without reports the last value carries forward. Withdrawals are not
subtracted and values never expire.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poolscope.config import DEPOSIT_TOPIC, QUANTILE_PROBABILITIES, WITHDRAWAL_TOPIC
from poolscope.functions.binary import hex_text, scaled_raw
from poolscope.functions.timecols import utc_day
from poolscope.operators.calendar import day_calendar, forward_fill_daily
from poolscope.operators.events import latest_per_key, select_events
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import of_pools, pool_managers, successful_pools, value_events
from poolscope.session import written

_ORDER = ["block_number", "index"]


def pool_value_events(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Value events of successfully created pools (binary ``fund_address``), repeats kept."""
    return value_events(event_logs, successful_pools(fund_creations))


def decode_value_events(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Every pool deposit and withdrawal as a typed row with the reported fund value.

    One row per distinct ``(block_number, index)``; a short payload keeps
    ``fund_value`` NULL (see ``short_payload_events`` for the quarantine).
    """
    events = pool_value_events(fund_creations, event_logs).dropDuplicates(_ORDER)
    return events.select(
        hex_text("fund_address").alias("fund_address"), "block_number", "index", "block_time", "day", "kind", "fund_value"
    )


def short_payload_events(decoded: DataFrame) -> DataFrame:
    """Quarantine: decoded value events whose payload was too short to hold the value."""
    return decoded.filter(F.col("fund_value").isNull())


def latest_values(events: DataFrame) -> DataFrame:
    """Each pool's latest value event by ``(block_number, index)`` (binary address)."""
    return latest_per_key(events, ["fund_address"], _ORDER)


def latest_fund_values(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Each pool's most recent reported fund value, with the event that reported it."""
    latest = latest_values(pool_value_events(fund_creations, event_logs))
    return latest.select(
        hex_text("fund_address").alias("fund_address"), "block_number", "index", "block_time", "kind", "fund_value"
    )


def tvl_total(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """One row: ``tvl`` = sum over pools of the value in each pool's latest event.

    A latest event with a short payload adds nothing (no fall-back to older
    events); ``tvl`` is NULL when no pool has a value.
    """
    latest = latest_values(pool_value_events(fund_creations, event_logs))
    return latest.agg(scaled_raw(F.sum("raw_value")).alias("tvl"))


def daily_closes(events: DataFrame) -> DataFrame:
    """The latest value event of each pool on each UTC day it reported."""
    return latest_per_key(events, ["fund_address", "day"], _ORDER).withColumnRenamed("day", "date")


def pool_daily_close(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Each pool's closing fund value on every day it reported one."""
    closes = daily_closes(pool_value_events(fund_creations, event_logs))
    return closes.select(hex_text("fund_address").alias("fund_address"), "date", "fund_value", "block_number", "index")


def value_intervals(closes: DataFrame) -> DataFrame:
    """Adds ``next_available_date``: the pool's next day with a close, NULL on its last.

    The window holds one pool's closes, at most one row per day.
    """
    w = Window.partitionBy("fund_address").orderBy("date")
    return closes.withColumn("next_available_date", F.lead("date").over(w))


def pool_value_intervals(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Daily closes of each pool with the next day on which the pool reports again."""
    intervals = value_intervals(daily_closes(pool_value_events(fund_creations, event_logs)))
    return intervals.select(hex_text("fund_address").alias("fund_address"), "date", "fund_value", "next_available_date")


def pool_value_changes(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Each pool's daily close beside its previous close: the day-over-day move of its fund value.

    Columns: ``fund_address, date, fund_value, previous_date, previous_value,
    change`` (``change`` is NULL on a pool's first close or when either value
    is NULL). The change is taken on the raw integers and then scaled, so it
    is exact. The window holds one pool's closes, at most one per day.
    """
    closes = daily_closes(pool_value_events(fund_creations, event_logs))
    w = Window.partitionBy("fund_address").orderBy("date")
    moves = closes.select(
        "fund_address",
        "date",
        "fund_value",
        "raw_value",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("fund_value").over(w).alias("previous_value"),
        F.lag("raw_value").over(w).alias("previous_raw"),
    )
    return moves.select(
        hex_text("fund_address").alias("fund_address"),
        "date",
        "fund_value",
        "previous_date",
        "previous_value",
        scaled_raw((F.col("raw_value") - F.col("previous_raw")).cast("decimal(38,0)")).alias("change"),
    )


def pool_value_daily(
    fund_creations: DataFrame, event_logs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Each pool's fund value on every calendar day from its first close, carried forward."""
    intervals = value_intervals(daily_closes(pool_value_events(fund_creations, event_logs)))
    filled = forward_fill_daily(intervals, start_date, as_of.date())
    return filled.select(hex_text("fund_address").alias("fund_address"), "date", "fund_value")


def pool_tvl_share_daily(
    spark: SparkSession, fund_creations: DataFrame, event_logs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """Each pool's value and share of the day's TVL on every calendar day it holds a value.

    Columns: ``fund_address, date, fund_value, tvl, share`` (``share`` is a
    double, NULL when the pool's value or the day's TVL is NULL or zero). The
    per-pool days come from the forward fill, which is this report's own
    output; each day's TVL is the sum of that day's rows (raw integers,
    scaled once, so it is exact), a window partitioned by date that holds at
    most one row per pool. The value events are read once.
    """
    events = pool_value_events(fund_creations, event_logs)
    filled = forward_fill_daily(value_intervals(daily_closes(events)), start_date, as_of.date())
    with_total = filled.withColumn("tvl", scaled_raw(F.sum("raw_value").over(Window.partitionBy("date"))))
    share = F.when(
        F.col("tvl") != 0, F.col("fund_value").cast("double") / F.col("tvl").cast("double")
    )
    return with_total.select(
        hex_text("fund_address").alias("fund_address"), "date", "fund_value", "tvl", share.alias("share")
    )


def tvl_changes(events: DataFrame) -> DataFrame:
    """Per pool and close day, how the pool changes the running totals.

    ``d_raw``: change of its value in raw units (a NULL value counts as 0),
    ``d_valued``: change of the number of pools with a non-null value,
    ``d_pools``: 1 on the pool's first close. Summing these over days up to d
    gives the TVL of day d without expanding every pool over every day.
    """
    closes = daily_closes(events)
    w = Window.partitionBy("fund_address").orderBy("date")
    prev_raw = F.lag("raw_value").over(w)
    is_first = F.lag("date").over(w).isNull()
    valued = F.col("raw_value").isNotNull().cast("int")
    return closes.select(
        "date",
        (F.coalesce(F.col("raw_value"), F.lit(0).cast("decimal(38,0)")) - F.coalesce(prev_raw, F.lit(0).cast("decimal(38,0)")))
        .cast("decimal(38,0)")
        .alias("d_raw"),
        (valued - F.when(is_first, 0).otherwise(F.lag(valued).over(w))).alias("d_valued"),
        F.when(is_first, 1).otherwise(0).alias("d_pools"),
    )


def daily_totals(spark: SparkSession, events: DataFrame, start_date: dt.date, as_of: dt.datetime) -> DataFrame:
    """``date, raw`` over the calendar from value events: the day's total in raw units, NULL if no pool has a value.

    Changes before ``start_date`` fold into its first day, so earlier values
    carry in. The running total is a window over calendar days only, whose
    size is the calendar's length, not the data's.
    """
    end = as_of.date()
    changes = (
        tvl_changes(events)
        .filter(F.col("date") <= F.lit(end))
        .withColumn("date", F.greatest(F.col("date"), F.lit(start_date)))
        .groupBy("date")
        .agg(F.sum("d_raw").alias("d_raw"), F.sum("d_valued").alias("d_valued"), F.sum("d_pools").alias("d_pools"))
    )
    days = day_calendar(spark, start_date, end, "date")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = days.join(changes, "date", "left").select(
        "date",
        F.sum(F.coalesce("d_raw", F.lit(0).cast("decimal(38,0)"))).over(running).alias("raw"),
        F.sum(F.coalesce("d_valued", F.lit(0))).over(running).alias("valued"),
        F.sum(F.coalesce("d_pools", F.lit(0))).over(running).alias("pools"),
    )
    return totals.filter(F.col("pools") > 0).select(
        "date", F.when(F.col("valued") > 0, F.col("raw").cast("decimal(38,0)")).alias("raw")
    )


def tvl_daily_from_events(spark: SparkSession, events: DataFrame, start_date: dt.date, as_of: dt.datetime) -> DataFrame:
    """``date, tvl`` over the calendar from value events (binary pool address, raw values)."""
    return daily_totals(spark, events, start_date, as_of).select("date", scaled_raw("raw").alias("tvl"))


def tvl_daily(
    spark: SparkSession, fund_creations: DataFrame, event_logs: DataFrame, start_date: dt.date, as_of: dt.datetime
) -> DataFrame:
    """TVL at the close of each calendar day, carrying each pool's last value forward.

    One row per calendar day on which at least one pool has reported;
    ``tvl`` sums each pool's latest value dated on or before the day.
    """
    return tvl_daily_from_events(spark, pool_value_events(fund_creations, event_logs), start_date, as_of)


def tvl_by_manager(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Current value locked per manager: ``manager, pools, tvl``.

    A pool's manager is the ``_manager`` of its successful creation (the lowest
    address if repeated creations disagree).
    """
    managers = pool_managers(fund_creations)
    latest = latest_values(pool_value_events(fund_creations, event_logs))
    return (
        latest.join(managers, "fund_address")
        .groupBy("manager")
        .agg(F.count("*").alias("pools"), scaled_raw(F.sum("raw_value")).alias("tvl"))
        .select(hex_text("manager").alias("manager"), "pools", "tvl")
    )


def top_pools_by_tvl(fund_creations: DataFrame, event_logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pools with the largest current fund value, ties by address.

    A distributed top-k (each task keeps its best ``k``); only ``k`` rows
    reach the final ranking.
    """
    latest = latest_values(pool_value_events(fund_creations, event_logs)).filter(F.col("fund_value").isNotNull())
    top = latest.select(hex_text("fund_address").alias("fund_address"), "fund_value").orderBy(
        F.col("fund_value").desc(), F.col("fund_address").asc()
    ).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("fund_value").desc(), F.col("fund_address").asc()))
    return top.select(rank.cast("int").alias("rank"), "fund_address", "fund_value")


def fund_value_quantiles(
    fund_creations: DataFrame, event_logs: DataFrame, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the pools' latest non-null fund values: ``q, value_at_q``.

    A mergeable quantile sketch (``percentile_approx``, rank error 1/accuracy)
    finds each quantile as a double in one pass; only those few doubles reach
    the driver. The answer is then the smallest exact fund value at or above
    each, found in a second pass, so every result is a member of the set.
    Both passes read the written latest values, one row per pool, so the logs
    are decoded once.
    """
    latest = latest_values(pool_value_events(fund_creations, event_logs)).filter(F.col("fund_value").isNotNull())
    values = written(latest.select("fund_value", F.col("fund_value").cast("double").alias("x")), "latest-values")
    cuts = values.agg(F.percentile_approx("x", list(probabilities), accuracy).alias("p")).first()["p"] or []
    picks = [
        F.min(F.when(F.col("x") >= F.lit(cut), F.col("fund_value"))).alias(f"v{i}") for i, cut in enumerate(cuts)
    ]
    if not picks:
        return values.sparkSession.createDataFrame([], "q double, value_at_q decimal(38,18)")
    row = values.agg(*picks)
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col(f"v{i}").alias("value_at_q")) for i, q in enumerate(probabilities)])
    return row.select(F.inline(pairs))


def flow_counts(event_logs: DataFrame) -> DataFrame:
    """Per contract (binary address) and UTC day: ``deposits`` and ``withdrawals``, each event counted once.

    Works on a batch or a streaming ``event_logs``: events are deduplicated
    by ``(block_number, index)`` before counting. Payload validity does not
    matter here.
    """
    events = select_events(event_logs, [DEPOSIT_TOPIC, WITHDRAWAL_TOPIC])
    distinct_events = events.select("contract_address", "topic1", "block_number", "index", "block_time").dropDuplicates(
        _ORDER
    )
    return distinct_events.groupBy(
        F.col("contract_address").alias("fund_address"), utc_day("block_time").alias("day")
    ).agg(
        F.count(F.when(F.col("topic1") == F.lit(DEPOSIT_TOPIC), 1)).alias("deposits"),
        F.count(F.when(F.col("topic1") == F.lit(WITHDRAWAL_TOPIC), 1)).alias("withdrawals"),
    )


def pool_flows_daily(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Deposits and withdrawals of each pool per UTC day over all event logs."""
    return of_pools(flow_counts(event_logs), successful_pools(fund_creations)).select(
        hex_text("fund_address").alias("fund_address"), "day", "deposits", "withdrawals"
    )


def pool_event_logs(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Every log emitted by a successfully created pool, with the pool's name.

    One row per distinct ``(block_number, index)``; if repeated creation rows
    disagree on the name, the lowest non-null name is taken. The name lookup
    (one row per pool) is broadcast under the measured bound, so the logs are
    matched where they are read.
    """
    names = (
        fund_creations.filter(F.col("call_success") & F.col("output_0").isNotNull())
        .groupBy(F.col("output_0").alias("pool"))
        .agg(F.min("_fundName").alias("fund_name"))
    )
    logs = event_logs.select("contract_address", "topic1", "block_number", "index", "block_time")
    joined = logs.join(small_side(names), logs["contract_address"] == names["pool"]).dropDuplicates(_ORDER)
    return joined.select(
        hex_text("contract_address").alias("fund_address"),
        hex_text("topic1").alias("topic1"),
        "block_number",
        "index",
        "block_time",
        "fund_name",
    )


def pool_max_drawdown(fund_creations: DataFrame, event_logs: DataFrame) -> DataFrame:
    """Each pool's largest fall of its daily closing value from an earlier peak.

    Columns: ``fund_address, closes, peak_date, peak_value, trough_date,
    trough_value, max_drawdown``. Over a pool's valued daily closes (a day
    whose close carries no value is skipped), the running peak is the
    highest close so far; the drawdown of a day is ``(peak - close) / peak``
    (0 while the peak is 0). The trough is the day of the largest drawdown,
    the earliest on ties, and ``peak_date`` the day its peak was first
    reached. A pool whose value never fell reports 0 at its first close.
    Pools without a valued close are absent.

    Every window holds one pool's closes, at most one row per calendar day;
    the closes share one shuffle on the pool, since a peak's run of days is
    clustered by pool too.
    """
    closes = daily_closes(pool_value_events(fund_creations, event_logs)).filter(F.col("fund_value").isNotNull())
    pool = Window.partitionBy("fund_address")
    so_far = pool.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_peak = closes.select(
        "fund_address", "date", "raw_value", "fund_value", F.max("raw_value").over(so_far).alias("peak_raw")
    )
    drawdown = F.when(
        F.col("peak_raw") > 0,
        (F.col("peak_raw") - F.col("raw_value")).cast("double") / F.col("peak_raw").cast("double"),
    ).otherwise(F.lit(0.0))
    # The running peak only changes on a close that sets it, so the days
    # sharing one peak form a run whose first day is where it was reached.
    scored = with_peak.select(
        "fund_address",
        "date",
        "fund_value",
        "peak_raw",
        F.min("date").over(Window.partitionBy("fund_address", "peak_raw")).alias("peak_date"),
        drawdown.alias("drawdown"),
        F.count("*").over(pool).alias("closes"),
    )
    earliest_first = F.datediff(F.lit(dt.date(1970, 1, 1)), F.col("date"))
    trough = latest_per_key(scored, ["fund_address"], [F.col("drawdown"), earliest_first])
    return trough.select(
        hex_text("fund_address").alias("fund_address"),
        "closes",
        "peak_date",
        scaled_raw("peak_raw").alias("peak_value"),
        F.col("date").alias("trough_date"),
        F.col("fund_value").alias("trough_value"),
        F.col("drawdown").alias("max_drawdown"),
    )

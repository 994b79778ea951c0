"""Day calendars and step-function fills over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def timestamp_lit(ts: dt.datetime) -> Column:
    """A timestamp literal read in the session time zone (UTC)."""
    return F.to_timestamp(F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")))


def day_calendar(spark: SparkSession, start: dt.date, end: dt.date, name: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end``, both included; empty if start is after end.

    Its size is the number of days, independent of the data.
    """
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return bounds.select(F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))).alias(name))


def forward_fill_daily(
    intervals: DataFrame, start: dt.date, end: dt.date, date_col: str = "date", next_col: str = "next_available_date"
) -> DataFrame:
    """Repeat each row on every calendar day from ``date_col`` to the day before ``next_col``.

    A row without a next date holds until ``end``. Days are clipped to the
    calendar ``[start, end]``, so values from before ``start`` carry in. The
    work is linear in the output: each row explodes into its own days, with no
    join against the calendar.
    """
    lo = F.greatest(F.col(date_col), F.lit(start))
    hi = F.least(F.coalesce(F.date_sub(F.col(next_col), 1), F.lit(end)), F.lit(end))
    return intervals.withColumn("_days", F.when(lo <= hi, F.sequence(lo, hi))).select(
        "*", F.explode("_days").alias("_day")
    ).drop("_days", date_col).withColumnRenamed("_day", date_col)

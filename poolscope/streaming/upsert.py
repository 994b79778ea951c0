"""Daily TVL table kept current by merging recomputed days as value events arrive.

Each micro-batch of raw logs is decoded into pool value events, appended to
an event store partitioned by month. The days a batch can change are those
from the first day of its earliest event's month on: a late event changes
every later day up to its pool's next event. Only those months are rebuilt,
from two inputs whose size does not grow with history:

* the stored events of the rebuilt months (a partition-pruned scan), and
* each pool's last event before them, read from a month-close table that
  holds one row per pool and month.

The rebuilt months of the TVL table and of the month-close table are then
overwritten as whole partitions (dynamic partition overwrite); older months
stay untouched. A batch replayed after a restart appends copies of events
already stored, which leave every latest value, and so every result,
unchanged; each step is therefore idempotent and nothing is double counted.

The store holds the events of every contract, and pools are picked when days
are rebuilt. After the stream, the table is carried on from its last day to the
as-of day, and rebuilt from the first event of any pool registered since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.operators.events import latest_per_key
from poolscope.operators.pools import decode_words, of_pools, successful_pools, value_words
from poolscope.plans.tvl import tvl_daily_from_events

EVENT_COLUMNS = ["fund_address", "block_number", "index", "block_time", "day", "kind", "word"]
EVENT_SCHEMA = (
    "fund_address binary, block_number bigint, index bigint, block_time timestamp, day date, "
    "kind string, word binary"
)
TVL_SCHEMA = "date date, tvl decimal(38,18)"


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` if nothing is written yet."""
    return read_if_written(spark, path, schema) or spark.createDataFrame([], schema)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet table at ``path``, which may have no rows and so no file; None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def month_key(day: F.Column | str) -> F.Column:
    """``yyyymm`` of a date as an integer partition key."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _overwrite_months(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def upsert_batch(
    spark: SparkSession,
    logs: DataFrame,
    fund_creations: DataFrame,
    output: str,
    start_date: dt.date,
    as_of: dt.datetime,
) -> None:
    """Store one batch's value events and rebuild the TVL months it touches."""
    events = value_words(logs).select(*EVENT_COLUMNS).withColumn("month", month_key("day")).persist()
    try:
        first_day = events.agg(F.min("day").alias("d")).first()["d"]
        if first_day is None:
            return
        events.write.mode("append").partitionBy("month").parquet(f"{output}/value_events")
    finally:
        events.unpersist()
    rebuild(spark, fund_creations, output, first_day, start_date, as_of)


def rebuild(
    spark: SparkSession, fund_creations: DataFrame, output: str, from_day: dt.date, start_date: dt.date, as_of: dt.datetime
) -> None:
    """Rebuild the TVL table from the month of ``from_day``, or of its last day if that is earlier, to ``as_of``."""
    last_day = read_tvl_table(spark, output).agg(F.max("date").alias("d")).first()["d"]
    from_day = min(from_day, last_day or from_day)
    from_month = from_day.year * 100 + from_day.month
    events = read_or_empty(spark, f"{output}/value_events", EVENT_SCHEMA + ", month int")
    recent = events.filter(F.col("month") >= from_month)
    carry_in = _latest_before(spark, f"{output}/month_closes", from_month)
    history = of_pools(recent.select(*EVENT_COLUMNS).unionByName(carry_in), successful_pools(fund_creations))

    closes = latest_per_key(recent, ["fund_address", "month"], ["block_number", "index"])
    _overwrite_months(closes, f"{output}/month_closes")

    days = tvl_daily_from_events(spark, decode_words(history), max(start_date, from_day.replace(day=1)), as_of)
    _overwrite_months(days.withColumn("month", month_key("date")), f"{output}/tvl_daily")


def catch_up(spark: SparkSession, fund_creations: DataFrame, output: str, start_date: dt.date, as_of: dt.datetime) -> None:
    """Carry the table on to ``as_of``, and add the past of pools registered since the last run."""
    events = read_or_empty(spark, f"{output}/value_events", EVENT_SCHEMA + ", month int")
    new = new_pools(spark, fund_creations, output)
    late = None if new is None else of_pools(events, successful_pools(new)).agg(F.min("day").alias("d")).first()["d"]
    last_day = read_tvl_table(spark, output).agg(F.max("date").alias("d")).first()["d"]
    if late or (last_day and last_day < as_of.date()):
        rebuild(spark, fund_creations, output, late or last_day, start_date, as_of)
    remember_pools(fund_creations, output)


def new_pools(spark: SparkSession, fund_creations: DataFrame, output: str) -> DataFrame | None:
    """Creation rows of pools that the last run into ``output`` didn't know; None before the first run."""
    known = read_if_written(spark, f"{output}/pools", "fund_address binary")
    if known is None:
        return None
    return fund_creations.join(known, fund_creations["output_0"] == known["fund_address"], "left_anti")


def remember_pools(fund_creations: DataFrame, output: str) -> None:
    """Note the pools of this run for :func:`new_pools`; earlier notes stay."""
    successful_pools(fund_creations).select("fund_address").write.mode("append").parquet(f"{output}/pools")


def _latest_before(spark: SparkSession, closes_path: str, month: int) -> DataFrame:
    """Each pool's last stored event before ``month``, from the month-close table."""
    closes = read_or_empty(spark, closes_path, EVENT_SCHEMA + ", month int")
    earlier = closes.filter(F.col("month") < month)
    return latest_per_key(earlier, ["fund_address"], ["block_number", "index"]).select(*EVENT_COLUMNS)


def run_upsert_stream(
    spark: SparkSession,
    logs_stream: DataFrame,
    fund_creations: DataFrame,
    output: str,
    start_date: dt.date,
    as_of: dt.datetime,
    available_now: bool = True,
):
    """Start the stream that maintains ``<output>/tvl_daily`` from raw logs."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, fund_creations, output, start_date, as_of)

    writer = logs_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_tvl_table(spark: SparkSession, output: str) -> DataFrame:
    """The maintained daily TVL table: ``date, tvl`` (empty before the first value event)."""
    return read_or_empty(spark, f"{output}/tvl_daily", TVL_SCHEMA + ", month int").select("date", "tvl")

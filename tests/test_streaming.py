"""Streaming jobs: after several batches, late rows, repeats and a restart, the
maintained tables equal what the batch reports compute over the same rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import random

import pytest

from poolscope import reports
from tests.helpers import addr, creation, table, ts, tx, value_log

D = decimal.Decimal
E18 = 10**18
A, B, C = addr(1, 1), addr(1, 2), addr(1, 3)
U, V = addr(4, 1), addr(4, 2)
AS_OF = dt.datetime(2024, 3, 1)
START = dt.date(2024, 1, 1)


def in_month(row: dict, month: int, day: int) -> dict:
    """A copy of a test row moved to another day of 2024."""
    moved = dict(row)
    for key in ("block_time", "ingested_at"):
        if key in moved:
            moved[key] = ts(day, month=month)
    return moved


def late(row: dict, days: int = 9) -> dict:
    """A copy of a test row that reached the indexer ``days`` days after its block."""
    return {**row, "ingested_at": row["block_time"] + dt.timedelta(days=days)}


@pytest.fixture
def feed(spark, tmp_path):
    """A table folder whose tables grow one file per call, as an indexer delivers them."""
    location = tmp_path / "tables"

    def add(name: str, rows: list[dict]) -> None:
        table(spark, name, rows).coalesce(1).write.mode("append").parquet(str(location / f"{name}.parquet"))

    add("fund_creations", [creation(A), creation(B), creation(C, success=False), creation(A)])
    return str(location), add


def test_days_are_utc_whatever_the_session_says(spark, feed):
    location, add = feed
    add("chain_txs", [{**tx(U, A, 2), "block_time": dt.datetime(2024, 1, 2, 1, tzinfo=dt.timezone.utc)}])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = [row["day"] for row in reports.investor_days(spark, location).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == [dt.date(2024, 1, 2)]


def test_a_grown_table_gets_its_new_days_and_quotes_need_no_logs(spark, feed):
    location, add = feed
    add("event_logs", [value_log(A, 10, 0, 1 * E18, day=5)])
    before = reports.tvl_daily(spark, location, as_of=dt.datetime(2024, 1, 6)).count()
    add("event_logs", [in_month(value_log(A, 100, 0, 3 * E18), 3, 3)])
    assert reports.tvl_daily(spark, location, as_of=dt.datetime(2024, 3, 4)).count() > before + 50
    assert reports.tvl_daily(spark, location).agg({"date": "max"}).first()[0] >= dt.date(2024, 3, 4)


def test_decoding_writes_short_payloads_to_a_quarantine(spark, feed, tmp_path):
    location, add = feed
    add("event_logs", [value_log(A, 10, 0, 1 * E18), value_log(A, 11, 0, 0, data=b"\x01")])
    got = reports.decode_value_events(spark, location, output=str(tmp_path / "values"))
    short = spark.read.parquet(str(tmp_path / "values/value_events_quarantine"))
    assert got.count() == 2 and [r["block_number"] for r in short.collect()] == [11]


def at_hour(row: dict, day: int, hour: int) -> dict:
    """A copy of a test row at another time."""
    return {**row, "block_time": ts(day, hour), "ingested_at": ts(day, hour)}


def alerts_of(got) -> list[tuple]:
    return sorted((r["block_number"], r["peak_value"], r["fund_value"], round(r["lost_share"], 9)) for r in got.collect())

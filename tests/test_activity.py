"""Pool activity reports: hand-worked cases and agreement with reference SQL at several idle spans."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from poolscope.plans import activity
from poolscope.plans.sql import reference_sql
from poolscope.sources.tables import Tables
from tests.helpers import CLOSE, addr, creation, duck_views, records, rows_of, table, ts, tx, value_log

A, B, C, D = addr(1, 1), addr(1, 2), addr(1, 3), addr(1, 4)
E18 = 10**18


def test_dormant_pools_cases(spark):
    def at(row, when):
        row["block_time"] = when
        return row

    as_of = dt.datetime(2024, 3, 1)
    txs = [
        at(tx(addr(3, 1), A, 1), ts(10, month=1)),  # A: last seen 51 days before as_of
        at(tx(addr(3, 1), B, 2), ts(20, month=2)),  # B: active within 30 days
        at(tx(addr(3, 2), C, 3), dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)),  # C: exactly at the cutoff
        at(tx(addr(3, 2), A, 4), ts(2, month=3)),  # after as_of: ignored
        at(tx(addr(3, 3), A, 5, success=False), ts(25, month=2)),  # failed: ignored
    ]
    logs = [
        value_log(A, 10, 0, 5 * E18, day=5),
        value_log(A, 20, 0, 7 * E18, day=9, deposit=False),
        value_log(D, 30, 0, 0, day=1, data=b"short"),
    ]
    logs[1]["block_time"] = ts(9, month=3)  # after as_of: ignored
    creations = table(spark, "fund_creations", [creation(A), creation(B), creation(C), creation(D)])
    got = rows_of(
        activity.dormant_pools(creations, table(spark, "chain_txs", txs), table(spark, "event_logs", logs), as_of)
    )
    assert got == records(
        [
            ("0x" + A.hex(), dt.datetime(2024, 1, 10, 12), 51, decimal.Decimal(5)),
            ("0x" + D.hex(), None, None, None),
        ]
    )


def test_pool_activity_daily_counts_copies_once(spark):
    rows = [tx(addr(3, 1), A, 1), tx(addr(3, 1), A, 1, n=1), tx(addr(3, 2), A, 1, n=2), tx(addr(3, 2), B, 2)]
    rows.append(dict(rows[0]))
    creations = table(spark, "fund_creations", [creation(A), creation(B)])
    got = rows_of(activity.pool_activity_daily(creations, table(spark, "chain_txs", rows)))
    assert got == records([("0x" + A.hex(), dt.date(2024, 1, 1), 3, 2), ("0x" + B.hex(), dt.date(2024, 1, 2), 1, 1)])


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
@pytest.mark.parametrize("idle_days", [10, 20, 30])
def test_dormant_pools_matches_reference_sql(spark, data_dir, snapshot, idle_days):
    location = os.path.join(data_dir, snapshot)
    sql = reference_sql.load("dormant_pools").replace("INTERVAL 30 DAY", f"INTERVAL {idle_days} DAY")
    expected = records(duck_views(location).sql(sql).fetchall())
    t = Tables(spark, location)
    got = activity.dormant_pools(t.fund_creations, t.chain_txs, t.event_logs, CLOSE, idle_days)
    assert rows_of(got) == expected
    if idle_days == 10:
        assert expected


def test_pool_overview(spark):
    first = creation(A, name="Beta", manager=addr(2, 9))
    again = creation(A, name="Alpha", manager=addr(2, 1), tx=b"\x05" * 32)
    again["call_block_time"] = ts(3)
    failed = creation(C, success=False)
    creations = table(spark, "fund_creations", [first, again, creation(B), failed])
    rows = [tx(addr(3, 1), A, 2), tx(addr(3, 1), A, 4, n=1), tx(addr(3, 2), A, 4, n=2), tx(addr(3, 3), C, 4)]
    rows.append(dict(rows[0]))
    logs = [value_log(A, 10, 0, 3 * E18, day=2), value_log(A, 20, 0, 4 * E18, day=4, deposit=False)]
    got = rows_of(
        activity.pool_overview(creations, table(spark, "chain_txs", rows), table(spark, "event_logs", logs))
    )
    manager_b = "0x" + (b"\x02" * 20).hex()
    assert got == records(
        [
            ("0x" + A.hex(), "Alpha", "P", "0x" + addr(2, 1).hex(), ts(1, 0), 2, 3, ts(4), decimal.Decimal(4), ts(4)),
            ("0x" + B.hex(), "Pool", "P", manager_b, ts(1, 0), 0, 0, None, None, None),
        ]
    )

"""Hand-worked cases on small tables built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from poolscope.config import FARM_ADDRESS, FARM_TOPIC
from poolscope.plans import catalog, farms, investors, pricing, tvl
from tests.helpers import addr, creation, rows_of, table, ts, tx, value_log, word

D = decimal.Decimal
E18 = 10**18
A, B, C = addr(1, 1), addr(1, 2), addr(1, 3)
START = dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def tvl_tables(spark):
    creations = table(spark, "fund_creations", [creation(A), creation(B), creation(C, success=False), creation(A)])
    logs = table(
        spark,
        "event_logs",
        [
            value_log(A, 10, 0, 100 * E18, day=1),
            value_log(C, 20, 0, 999 * E18, day=2),
            value_log(A, 30, 1, 150 * E18, day=3),
            value_log(A, 30, 2, 120 * E18, deposit=False, day=3),
            value_log(A, 30, 2, 120 * E18, deposit=False, day=3),
            value_log(B, 40, 0, 50 * E18, day=4),
            value_log(B, 50, 0, 0, deposit=False, day=5),
        ],
    )
    return creations, logs


def test_tvl_daily_carries_values(spark, tvl_tables):
    creations, logs = tvl_tables
    got = tvl.tvl_daily(spark, creations, logs, START, ts(5, 18).replace(tzinfo=None))
    assert rows_of(got) == [
        (dt.date(2024, 1, 2), D(100)),
        (dt.date(2024, 1, 3), D(120)),
        (dt.date(2024, 1, 4), D(170)),
        (dt.date(2024, 1, 5), D(120)),
    ]


def test_tvl_total_takes_latest_event(spark, tvl_tables):
    creations, logs = tvl_tables
    assert rows_of(tvl.tvl_total(creations, logs)) == [(D(120),)]


def test_tvl_without_logs(spark, tvl_tables):
    creations, logs = tvl_tables
    empty = logs.limit(0)
    assert rows_of(tvl.tvl_daily(spark, creations, empty, START, dt.datetime(2024, 1, 5))) == []
    assert rows_of(tvl.tvl_total(creations, empty)) == [(None,)]


def test_short_payload_latest_adds_nothing(spark):
    creations = table(spark, "fund_creations", [creation(A), creation(B)])
    logs = table(
        spark,
        "event_logs",
        [
            value_log(A, 10, 0, 100 * E18, day=1),
            value_log(A, 11, 0, 0, day=2, data=b"\x00" * 100),
            value_log(B, 12, 0, 7 * E18, day=2),
        ],
    )
    assert rows_of(tvl.tvl_total(creations, logs)) == [(D(7),)]
    daily = tvl.tvl_daily(spark, creations, logs, dt.date(2024, 1, 1), dt.datetime(2024, 1, 3))
    assert rows_of(daily) == [(dt.date(2024, 1, 1), D(100)), (dt.date(2024, 1, 2), D(7)), (dt.date(2024, 1, 3), D(7))]
    only_short = table(spark, "event_logs", [value_log(A, 11, 0, 0, day=2, data=b"\x00")])
    assert rows_of(tvl.tvl_daily(spark, creations, only_short, dt.date(2024, 1, 1), dt.datetime(2024, 1, 3))) == [
        (dt.date(2024, 1, 2), None),
        (dt.date(2024, 1, 3), None),
    ]


def test_pool_value_daily_and_intervals(spark, tvl_tables):
    creations, logs = tvl_tables
    daily = rows_of(tvl.pool_value_daily(creations, logs, START, dt.datetime(2024, 1, 5)))
    a = "0x" + A.hex()
    assert [r for r in daily if r[0] == a] == [
        (a, dt.date(2024, 1, 2), D(100)),
        (a, dt.date(2024, 1, 3), D(120)),
        (a, dt.date(2024, 1, 4), D(120)),
        (a, dt.date(2024, 1, 5), D(120)),
    ]
    intervals = rows_of(tvl.pool_value_intervals(creations, logs))
    assert (a, dt.date(2024, 1, 1), D(100), dt.date(2024, 1, 3)) in intervals
    assert (a, dt.date(2024, 1, 3), D(120), None) in intervals


def test_top_pools_and_managers(spark, tvl_tables):
    creations, logs = tvl_tables
    top = rows_of(tvl.top_pools_by_tvl(creations, logs, k=1))
    assert top == [(1, "0x" + A.hex(), D(120))]
    by_manager = rows_of(tvl.tvl_by_manager(creations, logs))
    assert by_manager == [("0x" + (b"\x02" * 20).hex(), 2, D(120))]


def test_pool_max_drawdown(spark):
    logs = [
        # Pool A closes 100, 80, 120, 90 (day 4 has an earlier 60 that the close replaces),
        # then a day whose close has no value, then 120 again and 90 again (a tie, so the
        # earlier trough wins; its peak was first reached on day 3).
        value_log(A, 10, 0, 100 * E18, day=1),
        value_log(A, 20, 0, 80 * E18, day=2),
        value_log(A, 30, 0, 120 * E18, day=3),
        value_log(A, 40, 0, 60 * E18, day=4),
        value_log(A, 41, 0, 90 * E18, deposit=False, day=4),
        value_log(A, 50, 0, 10 * E18, day=5),
        value_log(A, 51, 0, 0, day=5, data=b"short"),
        value_log(A, 60, 0, 120 * E18, day=6),
        value_log(A, 70, 0, 90 * E18, day=7),
        # Pool B only rises; pool C stays at zero.
        value_log(B, 10, 1, 5 * E18, day=1),
        value_log(B, 20, 1, 7 * E18, day=2),
        value_log(C, 10, 2, 0, day=1),
        value_log(C, 20, 2, 0, day=3),
    ]
    creations = table(spark, "fund_creations", [creation(A), creation(B), creation(C)])
    got = rows_of(tvl.pool_max_drawdown(creations, table(spark, "event_logs", logs)))
    day = lambda d: dt.date(2024, 1, d)
    assert got == sorted(
        [
            ("0x" + A.hex(), 6, day(3), D(120), day(4), D(90), 0.25),
            ("0x" + B.hex(), 2, day(1), D(5), day(1), D(5), 0.0),
            ("0x" + C.hex(), 2, day(1), D(0), day(1), D(0), 0.0),
        ],
        key=repr,
    )


@pytest.fixture(scope="module")
def investor_tables(spark):
    u = {i: addr(3, i) for i in range(1, 7)}
    creations = table(spark, "fund_creations", [creation(A), creation(B), creation(C, success=False)])
    txs = table(
        spark,
        "chain_txs",
        [
            tx(u[1], A, 1),
            tx(u[4], A, 1),
            tx(u[1], A, 2),
            tx(u[1], A, 2),
            tx(u[2], A, 2),
            tx(u[2], B, 3),
            tx(u[3], B, 5),
            tx(u[5], A, 5, success=False),
            tx(u[6], C, 5),
            tx(u[6], None, 5),
        ],
    )
    return creations, txs


def test_investor_counts(spark, investor_tables):
    creations, txs = investor_tables
    assert rows_of(investors.unique_investors(creations, txs)) == [(4,)]
    per_pool = investors.investors_per_pool(creations, txs).collect()
    assert [(r.fund_address, r.investors_per_fund) for r in per_pool] == [("0x" + B.hex(), 2), ("0x" + A.hex(), 3)]


def _concentration_tables(spark):
    """Pool A: 150 investors; one sends 5 transactions, three tie at 3, the rest send 1.

    Pool B: one investor with 2 transactions. One transaction row is copied,
    one failed and one goes to a pool that was never created.
    """
    rows = []

    def send(sender, pool, count, success=True):
        for _ in range(count):
            row = tx(sender, pool, 1, success=success)
            row["hash"] = len(rows).to_bytes(32, "big")
            rows.append(row)

    send(addr(4, 1), A, 5)
    for i in (2, 3, 4):
        send(addr(4, i), A, 3)
    for i in range(5, 151):
        send(addr(4, i), A, 1)
    send(addr(4, 1), B, 2)
    rows.append(dict(rows[0]))
    send(addr(4, 2), A, 1, success=False)
    send(addr(4, 3), C, 4)
    creations = table(spark, "fund_creations", [creation(A), creation(B), creation(C, success=False)])
    return creations, table(spark, "chain_txs", rows)


@pytest.mark.parametrize(
    "percent,expected_a",
    [
        (1, (150, 160, 2, 8, 0.05)),
        (10, (150, 160, 15, 25, 0.15625)),
        (100, (150, 160, 150, 160, 1.0)),
    ],
)
def test_investor_concentration_splits_ties_at_the_cut(spark, percent, expected_a):
    creations, txs = _concentration_tables(spark)
    got = rows_of(investors.investor_concentration(creations, txs, top_percent=percent))
    assert got == sorted([("0x" + A.hex(), *expected_a), ("0x" + B.hex(), 1, 2, 1, 2, 1.0)], key=repr)


def _retention_tables(spark):
    """Account u1 uses pool A in Dec 2023, Jan 2024 and Mar 2024; u2 in Jan 2024 twice (one row
    copied) and in Feb 2024; u3 only sends a failed transaction; u1 also uses pool B in Jan 2024."""
    u1, u2, u3 = addr(5, 1), addr(5, 2), addr(5, 3)
    rows = []

    def send(sender, pool, day, month, year=2024, success=True):
        row = tx(sender, pool, day, success=success, month=month)
        row["block_time"] = ts(day, month=month, year=year)
        row["hash"] = len(rows).to_bytes(32, "big")
        rows.append(row)

    send(u1, A, 31, 12, year=2023)
    send(u1, A, 5, 1)
    send(u1, A, 2, 3)
    send(u2, A, 5, 1)
    send(u2, A, 9, 1)
    rows.append(dict(rows[-1]))
    send(u2, A, 1, 2)
    send(u3, A, 1, 2, success=False)
    send(u1, B, 20, 1)
    creations = table(spark, "fund_creations", [creation(A), creation(B)])
    return creations, table(spark, "chain_txs", rows)


def test_pool_monthly_retention(spark):
    creations, txs = _retention_tables(spark)
    got = rows_of(investors.pool_monthly_retention(creations, txs))
    month = lambda y, m: dt.date(y, m, 1)
    a, b = "0x" + A.hex(), "0x" + B.hex()
    assert got == sorted(
        [
            (a, month(2023, 12), 1, 1, 0),
            (a, month(2024, 1), 2, 1, 1),
            (a, month(2024, 2), 1, 0, 1),
            (a, month(2024, 3), 1, 0, 0),
            (b, month(2024, 1), 1, 1, 0),
        ],
        key=repr,
    )


def test_pool_new_investors_daily(spark):
    creations, txs = _retention_tables(spark)
    got = rows_of(investors.pool_new_investors_daily(creations, txs))
    a, b = "0x" + A.hex(), "0x" + B.hex()
    assert got == sorted(
        [(a, dt.date(2023, 12, 31), 1), (a, dt.date(2024, 1, 5), 1), (b, dt.date(2024, 1, 20), 1)], key=repr
    )


def test_new_investors_daily(spark, investor_tables):
    creations, txs = investor_tables
    got = investors.new_investors_daily(spark, creations, txs, START, dt.datetime(2024, 1, 6, 9)).collect()
    assert [(r.day, r["count"]) for r in got] == [
        (dt.date(2024, 1, 5), 1),
        (dt.date(2024, 1, 4), 0),
        (dt.date(2024, 1, 2), 2),
    ]


@pytest.mark.parametrize(
    "day,expected", [(7, [(1, 3, 3)]), (6, [(0, 3, 3)]), (5, [])]
)
def test_new_investor_windows(spark, investor_tables, day, expected):
    creations, txs = investor_tables
    got = investors.new_investor_windows(spark, creations, txs, START, dt.datetime(2024, 1, day, 10))
    assert rows_of(got) == expected


def test_calendar_activity_keeps_idle_days(spark, investor_tables):
    creations, txs = investor_tables
    got = rows_of(investors.calendar_activity(spark, creations, txs, START, dt.datetime(2024, 1, 6)))
    days = [r[0] for r in got]
    assert (dt.date(2024, 1, 4), None) in got and (dt.date(2024, 1, 6), None) in got
    assert days.count(dt.date(2024, 1, 2)) == 2
    assert dt.date(2024, 1, 1) not in days


def test_monthly_cohorts(spark):
    u1, u2 = addr(3, 1), addr(3, 2)
    creations = table(spark, "fund_creations", [creation(A)])
    txs = table(spark, "chain_txs", [tx(u1, A, 3, month=1), tx(u1, A, 4, month=3), tx(u2, A, 5, month=3)])
    got = rows_of(investors.monthly_investor_cohorts(creations, txs))
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert got == [(jan, jan, 1), (jan, mar, 1), (mar, mar, 1)]


def test_asset_catalog(spark):
    creations = table(
        spark,
        "fund_creations",
        [
            creation(A, assets='[{"asset":"x"},{"asset":"y"}]'),
            creation(A, assets='[ {"asset": "x"}, {"asset": "y"} ]'),
            creation(B, assets='[{"asset":"x"},{"k":1}]'),
            creation(C, assets='[{"asset":"z"}]', success=False),
        ],
    )
    assert catalog.pool_catalog(creations).count() == 2
    assert [r.assets for r in catalog.pool_assets(creations).collect()] == [["x", "y", "x", None]]
    per_pool = rows_of(catalog.assets_per_pool(creations))
    assert per_pool == [("0x" + A.hex(), ("x", "y")), ("0x" + B.hex(), ("x", None))]
    assert rows_of(catalog.pools_per_asset(creations)) == [("x", 2), ("y", 1)]
    empty = table(spark, "fund_creations", [creation(A, assets="[]"), creation(B, assets=None)])
    assert catalog.pool_assets(empty).count() == 0


def test_unique_managers(spark):
    m1, m2 = addr(2, 1), addr(2, 2)
    creations = table(
        spark,
        "fund_creations",
        [creation(A, manager=m1), creation(B, manager=m1), creation(C, manager=m2, success=False)],
    )
    assert rows_of(catalog.unique_managers(creations)) == [(1,)]
    assert rows_of(catalog.unique_managers(creations.limit(0))) == [(0,)]


USDT, TK = addr(5, 0), addr(5, 1)
PAIR = addr(4, 1)
AS_OF = dt.datetime(2024, 1, 31, 12, 0, 30)
MINUTE = dt.datetime(2024, 1, 31, 11, 45, tzinfo=dt.timezone.utc)


def _lp_tables(spark, reserves=(400 * 10**6, 100 * E18), sync_block=10_001, usdt_quote=None, tk_minute=MINUTE, supply=50 * E18):
    pairs = table(spark, "dex_pairs", [{"pair": PAIR, "token0": USDT, "token1": TK}] * 2)
    assets = table(
        spark,
        "token_assets",
        [{"token_address": USDT, "symbol": "USDT", "decimals": 6}, {"token_address": TK, "symbol": "TK1", "decimals": 18}],
    )
    quotes = [{"minute": tk_minute, "symbol": "TK1", "price": 4.0}, {"minute": tk_minute, "symbol": "TK1", "price": 5.0}]
    if usdt_quote is not None:
        quotes.append({"minute": MINUTE, "symbol": "USDT", "price": usdt_quote})
    quotes_df = table(spark, "usd_quotes", quotes)
    supply_df = table(
        spark,
        "supply_calls",
        [
            {"contract_address": PAIR, "output_0": D(supply) if supply is not None else None, "call_block_number": 15_000, "call_index": 1},
            {"contract_address": PAIR, "output_0": D(1), "call_block_number": 14_000, "call_index": 9},
        ],
    )
    syncs = table(
        spark,
        "reserve_syncs",
        [
            {"contract_address": PAIR, "reserve0": D(reserves[0]), "reserve1": D(reserves[1]), "evt_block_number": sync_block, "evt_index": 2},
            {"contract_address": PAIR, "reserve0": D(1), "reserve1": D(1), "evt_block_number": 9_000, "evt_index": 5},
        ],
    )
    logs = table(spark, "event_logs", [{"block_number": 20_000, "index": 0, "contract_address": B, "topic1": word(1)}])
    return pairs, assets, quotes_df, supply_df, syncs, logs


@pytest.mark.parametrize(
    "change,expected",
    [
        ({}, 16.0),
        ({"reserves": (800 * 10**6, 50 * E18)}, 16.0),
        ({"usdt_quote": 0.25}, 8.0),
        ({"sync_block": 10_000}, None),
        ({"tk_minute": MINUTE - dt.timedelta(minutes=1)}, None),
        ({"supply": 0}, None),
        ({"supply": None}, None),
    ],
)
def test_lp_fair_price(spark, change, expected):
    got = pricing.lp_fair_price(*_lp_tables(spark, **change), AS_OF).collect()
    assert len(got) == 1 and got[0].pair == "0x" + PAIR.hex()
    assert got[0].lp_token_price == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize(
    "change,reason",
    [({"sync_block": 10_000}, "no_fresh_reserves"), ({"tk_minute": MINUTE - dt.timedelta(minutes=1)}, "no_price"),
     ({"supply": 0}, "zero_supply"), ({"supply": None}, "no_supply")],
)
def test_lp_price_gaps(spark, change, reason):
    got = pricing.lp_price_gaps(*_lp_tables(spark, **change), AS_OF).collect()
    assert [(r.pair, r.reason) for r in got] == [("0x" + PAIR.hex(), reason)]


def test_price_book_peg_and_quote(spark):
    _, assets, quotes, *_ = _lp_tables(spark)
    got = rows_of(pricing.price_book(quotes, assets, AS_OF))
    assert got == [("TK1", 4.0, True), ("USDT", 1.0, False)]


def _registration(emitter, block, farm_id, token):
    return {
        "contract_address": emitter, "topic1": FARM_TOPIC, "topic2": word(farm_id), "topic3": bytes(12) + token,
        "block_number": block, "index": 0, "data": b"", "block_time": ts(1),
    }


def test_farm_pool_lookup(spark):
    p, q, r, other = addr(4, 10), addr(4, 11), addr(4, 12), addr(8, 1)
    regs = [_registration(FARM_ADDRESS, 10, 1, p), _registration(FARM_ADDRESS, 11, 2, q), _registration(other, 12, 3, r)]
    logs = table(spark, "event_logs", regs)
    got = rows_of(farms.farm_pool_lookup(logs))
    ids = ["0x" + word(i).hex() for i in (1, 2, 3)]
    assert got == [(ids[0], "0x" + p.hex()), (ids[1], "0x" + q.hex()), (ids[2], None)]
    again = table(spark, "event_logs", regs + [_registration(FARM_ADDRESS, 13, 1, r)])
    assert (ids[0], "0x" + r.hex()) in rows_of(farms.farm_pool_lookup(again))
    assert farms.farm_registry(again).count() == 3


def test_small_side_broadcasts_only_within_bound(spark, capsys):
    from poolscope.operators.lookup import small_side

    facts = spark.createDataFrame([(i % 4, i) for i in range(40)], "k int, v int")
    lookup = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "k int, name string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = {}
        for bound in (3, 2):
            joined = facts.join(small_side(lookup, bound), "k", "left")
            joined.explain()
            plans[bound] = capsys.readouterr().out
            assert sorted(joined.collect()) == sorted(facts.join(lookup, "k", "left").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in plans[3]
    assert "BroadcastHashJoin" not in plans[2]

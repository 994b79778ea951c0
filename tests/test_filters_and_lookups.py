"""Hand-worked cases of the filter and lookup reports: each expected row follows from the few rows a test builds."""

from __future__ import annotations

import datetime as dt

import pytest

from poolscope import reports
from tests.helpers import addr, creation, rows_of, table, ts, tx, value_log

A, B, C = addr(1, 1), addr(1, 2), addr(1, 3)
U, V, W = addr(4, 1), addr(4, 2), addr(4, 3)
AS_OF = dt.datetime(2024, 1, 20, 10, 30, 45)
MINUTE = dt.datetime(2024, 1, 20, 10, 15, tzinfo=dt.timezone.utc)  # 15 minutes before the report's


def text(value: bytes) -> str:
    return "0x" + value.hex()


@pytest.fixture
def chain(spark, tmp_path):
    """Writes the given tables to a folder and returns it."""

    def build(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return build


def test_recent_cohort_takes_first_days_after_the_cut(spark, chain):
    pools = [creation(A), creation(C, success=False)]
    # U starts on the cut day itself, V a day later; W only used a failed pool, and failed once with A.
    txs = [tx(U, A, 13), tx(U, A, 19), tx(V, A, 14), tx(V, A, 15), tx(W, C, 18), tx(W, A, 18, success=False)]
    got = reports.recent_cohort(spark, chain(fund_creations=pools, chain_txs=txs), as_of=AS_OF)
    assert rows_of(got) == [(text(V), dt.date(2024, 1, 14))]


def test_investor_days_and_first_seen(spark, chain):
    txs = [tx(U, A, 3), tx(U, A, 3, n=1), tx(U, A, 2), tx(V, A, 30), tx(W, B, 1)]
    location = chain(fund_creations=[creation(A)], chain_txs=txs)
    days = [(text(U), dt.date(2024, 1, 2)), (text(U), dt.date(2024, 1, 3)), (text(V), dt.date(2024, 1, 30))]
    assert rows_of(reports.investor_days(spark, location)) == days
    # V comes after the as-of day, and U's first day counts from the start date on.
    first = reports.investor_first_seen(spark, location, start_date=dt.date(2024, 1, 3), as_of=AS_OF)
    assert rows_of(first) == [(text(U), dt.date(2024, 1, 3))]


def test_pair_tokens_keeps_unlisted_tokens(spark, chain):
    listed = {"token_address": U, "symbol": "USDX", "decimals": 6, "asset_type": 0, "added_at": ts(1)}
    unnamed = {"token_address": V, "symbol": None, "decimals": 18, "asset_type": 0, "added_at": ts(1)}
    pairs = [{"pair": A, "token0": U, "token1": V}, {"pair": A, "token0": U, "token1": V}, {"pair": B, "token0": W, "token1": U}]
    got = reports.pair_tokens(spark, chain(dex_pairs=pairs, token_assets=[listed, listed, unnamed]))
    assert rows_of(got) == sorted([
        (text(A), text(U), text(V), "USDX", 6, None, 18),
        (text(B), text(W), text(U), None, None, "USDX", 6),
    ], key=repr)


def test_quotes_count_at_the_pricing_minute_only(spark, chain):
    def quote(symbol, price, minute=MINUTE):
        return {"minute": minute, "symbol": symbol, "price": price}

    assets = [{"token_address": addr(5, n), "symbol": s, "decimals": 18} for n, s in enumerate(["AAA", "BBB", None])]
    quotes = [
        quote("AAA", 2.0), quote("AAA", 2.0), quote("AAA", 3.0), quote("aaa", 4.0), quote(None, 5.0),
        quote("BBB", 6.0, MINUTE + dt.timedelta(minutes=1)),
    ]
    location = chain(usd_quotes=quotes, token_assets=assets)
    assert rows_of(reports.listed_quotes(spark, location, as_of=AS_OF)) == [("AAA", 2), ("AAA", 3)]


def test_pool_event_logs_names_each_log_once(spark, chain):
    # Repeated creations of A disagree on its name: the lowest counts.
    pools = [creation(A, name="Zeta", tx=b"1"), creation(A, name="Alpha", tx=b"2"), creation(B, name=None), creation(C, success=False)]
    first, second = value_log(A, 10, 0, 1), value_log(B, 11, 3, 1, deposit=False, day=2)
    got = reports.pool_event_logs(spark, chain(fund_creations=pools, event_logs=[first, first, second, value_log(C, 12, 0, 1)]))
    assert rows_of(got) == sorted([
        (text(A), text(first["topic1"]), 10, 0, ts(1).replace(tzinfo=None), "Alpha"),
        (text(B), text(second["topic1"]), 11, 3, ts(2).replace(tzinfo=None), None),
    ], key=repr)

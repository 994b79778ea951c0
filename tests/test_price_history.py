"""The daily LP price history and its returns over days without syncs or quotes, worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from poolscope.plans import pricing
from tests.helpers import addr, table, ts


def test_silent_days_keep_reserves_but_not_quotes(spark):
    pair, coin, usdt = addr(1, 1), addr(2, 1), addr(2, 2)
    whole = 10**18
    history = pricing.reserve_price_history(
        table(spark, "dex_pairs", [{"pair": pair, "token0": coin, "token1": usdt}] * 2),
        table(spark, "token_assets", [{"token_address": coin, "symbol": "C", "decimals": 18}, {"token_address": usdt, "symbol": "USDT", "decimals": 6}]),
        table(spark, "usd_quotes", [{"minute": ts(day, hour), "symbol": "C", "price": price} for day, hour, price in ((2, 1, 7.0), (2, 9, 4.0), (2, 9, 5.0), (4, 3, 9.0))]),
        table(spark, "supply_calls", [{"contract_address": pair, "output_0": Decimal(6 * whole), "call_block_number": 1, "call_index": 0, "call_block_time": ts(1)}]),
        table(spark, "reserve_syncs", [
            {"contract_address": pair, "reserve0": Decimal(r0 * whole), "reserve1": Decimal(9 * 10**6), "evt_block_number": 2, "evt_index": index, "evt_block_time": ts(2)}
            for index, r0 in ((5, 4), (3, 1))
        ]),
        dt.date(2024, 1, 1), dt.datetime(2024, 1, 4, 12),
    ).persist()
    name, day = "0x" + pair.hex(), lambda n: dt.date(2024, 1, n)
    # 2 * sqrt(4 * 9) * sqrt(price of C) / 6
    assert sorted(tuple(r) for r in history.collect()) == [(name, day(2), 4.0, day(2)), (name, day(3), None, day(2)), (name, day(4), 6.0, day(2))]
    assert [tuple(r) for r in pricing.lp_price_returns(history).collect()] == [(name, day(4), 6.0, day(2), 0.5)]

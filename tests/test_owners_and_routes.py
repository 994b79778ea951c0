"""Linked investors and token prices through pairs equal plain Python searches over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest

from poolscope import reports
from poolscope.plans import investors
from tests.helpers import CLOSE, addr, creation, duck_views, table, tx


def _groups(accounts: set, links: list) -> dict:
    near = {a: set() for a in accounts}
    for a, b in links:
        if a in near and b in near:
            near[a].add(b)
            near[b].add(a)
    group = {}
    for start in sorted(accounts):
        work = [] if start in group else [start]
        while work:
            node = work.pop()
            if node not in group:
                group[node] = start
                work += near[node]
    return group


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_linked_investors_match_a_search(spark, data_dir, snapshot):
    location = os.path.join(data_dir, snapshot)
    con = duck_views(location)
    accounts = {a for (a,) in con.sql(
        'SELECT DISTINCT "from" FROM chain_txs WHERE success AND "to" IN (SELECT output_0 FROM fund_creations WHERE call_success)'
    ).fetchall()}
    group = _groups(accounts, con.sql('SELECT "from", "to" FROM chain_txs WHERE success AND value > 0').fetchall())
    sizes = {g: list(group.values()).count(g) for g in set(group.values())}
    expected = {("0x" + a.hex(), "0x" + g.hex(), sizes[g]) for a, g in group.items()}
    rows = [tuple(r) for r in reports.linked_investors(spark, location).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_only_investors_link(spark):
    a, b, c, outsider, pool = (addr(1, n) for n in range(5))
    send = lambda x, y, n, **kw: tx(x, y, 1, n=n, **kw) | {"value": Decimal(5)}
    txs = [tx(x, pool, 1, n=k) for k, x in enumerate((a, b, c))]
    txs += [send(b, a, 10), send(b, outsider, 11), send(outsider, c, 12), send(c, c, 13), send(c, a, 14, success=False)]
    rows = investors.linked_investors(table(spark, "fund_creations", [creation(pool)]), table(spark, "chain_txs", txs)).collect()
    name = lambda x: "0x" + x.hex()
    assert {tuple(r) for r in rows} == {(name(a), name(a), 2), (name(b), name(a), 2), (name(c), name(c), 1)}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_derived_prices_match_a_search(spark, data_dir, snapshot):
    location = os.path.join(data_dir, snapshot)
    con = duck_views(location)
    tokens = {"0x" + a.hex(): s for a, s in con.sql("SELECT DISTINCT token_address, symbol FROM token_assets").fetchall()}
    book = {r["symbol"]: r["exchange_rate_usd"] for r in reports.price_book(spark, location, as_of=CLOSE).collect()}
    amounts = {r["pair"]: (r["r0"], r["r1"]) for r in reports.scaled_reserves(spark, location).collect()}
    trades = []
    for r in reports.pair_tokens(spark, location).collect():
        r0, r1 = amounts.get(r["pair"], (None, None))
        if r0 and r1 and r["token0"] != r["token1"]:
            trades += [(r["token0"], r0, r["token1"], r1, r["pair"]), (r["token1"], r1, r["token0"], r0, r["pair"])]
    found = {t: (book[s], 0, None) for t, s in tokens.items() if book.get(s) and 0 < book[s] < math.inf}
    hops = 0
    while True:
        hops += 1
        offers = {}
        for token, amount, other, other_amount, pair in trades:
            if token not in found and other in found:
                money = other_amount * found[other][0]
                offers.setdefault(token, []).append((-money, pair, money / amount))
        if not offers:
            break
        found |= {token: (min(o)[2], hops, min(o)[1]) for token, o in offers.items()}
    rows = reports.derived_token_prices(spark, location, as_of=CLOSE).collect()
    assert len(rows) == len(tokens) and hops > 1
    for r in rows:
        price, hop, pair = found.get(r["token_address"], (None, None, None))
        assert (r["symbol"], r["hops"], r["via_pair"]) == (tokens[r["token_address"]], hop, pair)
        assert r["price_usd"] == (price if price is None else pytest.approx(price, rel=1e-9))

"""Realised gains, returns, USD values, reconciliation and shared investors against plain Python and SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest

from poolscope import reports
from poolscope.plans import overlap, transactions
from tests.helpers import CLOSE, addr, creation, duck_views, table, ts, tx, value_log

FLOWS = """
    SELECT DISTINCT ON (evt_block_number, evt_index) '0x' || lower(hex(contract_address)) pool, '0x' || lower(hex(investor)) investor,
           is_deposit, value::HUGEINT AS value, shares::HUGEINT AS shares, evt_block_number b, evt_index i, epoch(evt_block_time) t
    FROM fund_flows ORDER BY evt_block_number, evt_index
"""


def flow(pool: int, investor: int, block: int, deposit: bool, value: int, shares: int, time: dt.datetime | None = None) -> dict:
    return {
        "contract_address": addr(1, pool), "investor": addr(2, investor), "is_deposit": deposit, "value": Decimal(value), "shares": Decimal(shares),
        "evt_tx_hash": b"h", "evt_index": 0, "evt_block_number": block, "evt_block_time": time or ts(1),
    }


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_gains_match_a_queue_of_deposits(spark, data_dir, snapshot):
    location = os.path.join(data_dir, snapshot)
    queues, expected = collections.defaultdict(collections.deque), {}
    for pool, investor, is_deposit, value, shares, b, i, _ in duck_views(location).sql(FLOWS).fetchall():
        queue, left = queues[pool, investor], shares
        if is_deposit and shares:
            queue.append([shares, value, shares, b, i])
        while not is_deposit and left:
            lot = queue[0] if queue else None
            taken = min(left, lot[0]) if lot else left
            gain = value * taken / shares - lot[1] * taken / lot[2] if lot else None
            expected[b, i, *(lot[3:] if lot else (None, None))] = (pool, investor, taken, gain)
            left -= taken
            if lot:
                lot[0] -= taken
                if not lot[0]:
                    queue.popleft()
    got = reports.realised_gains(spark, location).collect()
    assert len(got) == len(expected) > 0
    for r in got:
        pool, investor, taken, gain = expected[r["sale_block"], r["sale_index"], r["buy_block"], r["buy_index"]]
        assert (r["fund_address"], r["investor"], int(r["shares"].scaleb(18))) == (pool, investor, taken)
        assert r["gain"] == (None if gain is None else pytest.approx(gain / 1e18, abs=1e-9 * (r["proceeds"] + r["cost"]) + 1e-300))


def test_returns_solve_their_equation(spark, data_dir):
    location, now = os.path.join(data_dir, "sf0.01"), CLOSE.replace(tzinfo=dt.timezone.utc).timestamp()
    flows = collections.defaultdict(list)
    for _, investor, is_deposit, value, _, _, _, t in duck_views(location).sql(FLOWS).fetchall():
        flows[investor].append((value / 1e18 * (1 if is_deposit else -1), (now - t) / 86_400 / 365))
    steps = np.linspace(math.log(0.001), math.log(1000), 4001)
    rows = reports.money_weighted_returns(spark, location, as_of=CLOSE).collect()
    assert {r["investor"] for r in rows} == set(flows)
    for r in rows:
        amount, years = np.array(flows[r["investor"]]).T
        value = lambda u: amount @ np.exp(np.outer(years, u)) - r["worth"]
        assert float(r["deposited"]) == pytest.approx(amount[amount > 0].sum()) and float(r["withdrawn"]) == pytest.approx(-amount[amount < 0].sum())
        if r["worth"] is None:
            assert r["yearly_growth"] is None
            continue
        at = value(steps)
        crossed = np.flatnonzero(at[:-1] * at[1:] < 0)
        if r["yearly_growth"] is None:
            assert not len(crossed) or not amount.any()
            continue
        u = math.log(r["yearly_growth"])
        assert value(np.array([u - 1e-7]))[0] * value(np.array([u + 1e-7]))[0] <= 0
        assert not len(crossed) or abs(u) <= np.abs(steps[crossed]).min() + 0.004


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_usd_values_match_an_as_of_join(spark, data_dir, snapshot):
    location = os.path.join(data_dir, snapshot)
    expected = duck_views(location).sql("""
        WITH q AS (SELECT minute, min(price) price FROM usd_quotes WHERE symbol = 'WMATIC' AND price > 0 AND isfinite(price) GROUP BY 1),
        t AS (SELECT DISTINCT ON (hash) * FROM chain_txs)
        SELECT '0x' || lower(hex(hash)), epoch(q.minute), q.price, if(success, t.value::DOUBLE, 0) / 1e18 * q.price, gas_used::DOUBLE * gas_price / 1e18 * q.price
        FROM t ASOF LEFT JOIN q ON t.block_time >= q.minute
    """).fetchall()
    expected = {r[0]: r[1:] for r in expected}
    got = reports.transaction_usd_values(spark, location).collect()
    assert len(got) == len(expected)
    for r in got:
        minute, *numbers = expected[r["hash"]]
        assert (r["price_minute"] and r["price_minute"].timestamp()) == minute
        assert [r["price_usd"], r["value_usd"], r["fee_usd"]] == [n if n is None else pytest.approx(n, rel=1e-9) for n in numbers]


def test_prices_carry_over_days_and_skip_unusable_quotes(spark):
    quote = lambda day, hour, price: {"minute": ts(day, hour), "symbol": "WMATIC", "decimals": 18, "price": price}
    quotes = [quote(2, 1, 3.0), quote(2, 1, 2.0), quote(2, 5, math.nan), quote(2, 6, math.inf), quote(2, 7, 0.0), quote(9, 8, 5.0)]
    txs = [tx(addr(1, k), None, day, n=k) for k, day in enumerate((1, 2, 8, 9))]
    got = transactions.transaction_usd_values(table(spark, "chain_txs", txs), table(spark, "usd_quotes", quotes), "WMATIC")
    assert [r["price_usd"] for r in got.orderBy("block_time").collect()] == [None, 2.0, 2.0, 5.0]


def test_each_kind_of_disagreement_is_named(spark):
    pool, other, unit = addr(1, 1), addr(1, 2), 10**18
    logs = [value_log(pool, b, 0, unit) for b in (1, 2, 4)] + [value_log(pool, 3, 0, unit, data=b"short"), value_log(addr(1, 7), 8, 0, unit)]
    decoded = [flow(1, 1, b, True, 1, 1) | {"evt_tx_hash": b"\x07" * 32} for b in (1, 4, 5)]
    decoded[1] |= {"is_deposit": False}
    got = transactions.reconcile_flows(
        table(spark, "fund_creations", [creation(pool), creation(other)]), table(spark, "event_logs", [*logs, logs[0]]), table(spark, "fund_flows", [*decoded, decoded[0]])
    )
    assert {(r["block_number"], r["problem"], r["kind"]) for r in got.collect()} == {
        (2, "missing_flow", "deposit"), (3, "unreadable_event", "deposit"), (4, "different", "deposit"), (5, "missing_event", "deposit"),
    }


@pytest.fixture(scope="module")
def activity(data_dir):
    sql = """SELECT '0x' || lower(hex("to")), lower(hex("from")), timezone('UTC', block_time)::DATE FROM chain_txs
             WHERE success AND "to" IN (SELECT output_0 FROM fund_creations WHERE call_success)"""
    return set(duck_views(os.path.join(data_dir, "sf0.1")).sql(sql).fetchall())


@pytest.fixture(scope="module")
def similar(activity):
    pools = collections.defaultdict(set)
    for pool, account, _ in activity:
        pools[pool].add(account)
    names, expected = sorted(pools), {}
    for k, a in enumerate(names):
        for b in names[k + 1 :]:
            shared = len(pools[a] & pools[b])
            if shared >= 0.1 * (len(pools[a]) + len(pools[b]) - shared):
                expected[a, b] = shared, shared / (len(pools[a]) + len(pools[b]) - shared)
    return expected


def test_similar_pools_are_exact_and_nearly_complete(spark, data_dir, similar):
    expected = similar
    got = {(r["pool_a"], r["pool_b"]): (r["shared_investors"], r["similarity"]) for r in reports.similar_pools(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert all(expected[pair] == pytest.approx(found) for pair, found in got.items())
    assert len(got) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize("largest", [50_000, 100])
def test_no_similar_pools_are_missed_in_blocks_or_beside_them(spark, data_dir, similar, monkeypatch, largest):
    monkeypatch.setattr(overlap, "LARGEST_POOL", largest)
    got = [tuple(r)[:3] for r in reports.similar_pools(spark, os.path.join(data_dir, "sf0.1")).collect()]
    assert sorted(got) == sorted((*pair, shared) for pair, (shared, _) in similar.items())


def test_blocks_compared_in_steps_give_the_same_pairs(monkeypatch):
    rng = np.random.default_rng(1)
    accounts = [[bytes([a]) for a in rng.choice(60, rng.integers(0, 20), replace=False)] for _ in range(40)]
    for second in (0, 1):
        blocks = {"block": [k % 2 * second for k in range(40)], "one": [0] * 40, "two": [second] * 40}
        pools = pa.table(blocks | {"fund_address": [addr(1, k) for k in range(40)], "investors": [max(1, len(own)) for own in accounts], "accounts": accounts})
        monkeypatch.setattr(overlap, "PAIRS_AT_ONCE", 1_000_000)
        whole = overlap.similar_in_blocks(pools, 0.2)
        monkeypatch.setattr(overlap, "PAIRS_AT_ONCE", 50)
        assert overlap.similar_in_blocks(pools, 0.2).equals(whole)
        pairs = [(a, b) for a in range(40) for b in range(40) if (a % 2 < b % 2 if second else a < b)]
        both = {(a, b): ({*accounts[a]} & {*accounts[b]}, {*accounts[a]} | {*accounts[b]}) for a, b in pairs}
        expected = {(addr(1, a), addr(1, b)): len(own) for (a, b), (own, every) in both.items() if len(own) >= 0.2 * len(every) > 0}
        assert {(r["one"], r["two"]): r["shared_investors"] for r in whole.to_pylist()} == expected


def test_investors_of_ranges_are_near_the_exact_counts(spark, data_dir, activity):
    days = collections.defaultdict(set)
    for _, account, day in activity:
        days[day].add(account)
    rows = reports.investors_by_range(spark, os.path.join(data_dir, "sf0.1"), as_of=CLOSE).collect()
    assert len(rows) == len({(r["first_day"], r["last_day"]) for r in rows}) == 4 * 1070
    for r in rows[::7]:
        exact = len(set().union(*(own for day, own in days.items() if r["first_day"] <= day <= r["last_day"])))
        assert abs(r["investors_approx"] - exact) <= max(1 if exact < 20 else 0, 0.05 * exact)


def test_ranges_are_cut_into_few_blocks():
    for first, last in [(0, 0), (5, 4), (1, 6), (18836, 19905), (1023, 5000), (-3, 9)]:
        blocks = overlap.range_blocks(first, last)
        assert [day for size, block in blocks for day in range(size * block, size * (block + 1))] == list(range(first, last + 1))
        assert len(blocks) <= 2 * overlap.LARGEST_BLOCK + (last - first) // 2**overlap.LARGEST_BLOCK + 1

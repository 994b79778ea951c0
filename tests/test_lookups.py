"""Pricing chosen pairs and resolving chosen farm ids give the rows of the full reports."""

from __future__ import annotations

from poolscope import reports
from tests.helpers import CLOSE, records, rows_of


def test_lp_fair_price_of_chosen_pairs(spark, sf001):
    full = {r["pair"]: r["lp_token_price"] for r in reports.lp_fair_price(spark, sf001, as_of=CLOSE).collect()}
    priced = sorted(p for p, v in full.items() if v is not None)
    unpriced = sorted(p for p, v in full.items() if v is None)
    chosen = priced[:2] + unpriced[:1] + [priced[2].upper().replace("0X", "0x")]
    # An address that is no pair, made up for the test.
    chosen.append("0x" + "ab" * 20)
    got = reports.lp_fair_price(spark, sf001, as_of=CLOSE, pairs=chosen)
    assert rows_of(got) == records((p, full[p]) for p in priced[:3] + unpriced[:1])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "In(pair," in plan and "In(contract_address," in plan


def test_farm_pool_lookup_of_chosen_ids(spark, sf001):
    full = {r["pool_id"]: r["lp_token_address"] for r in reports.farm_pool_lookup(spark, sf001).collect()}
    known = sorted(full)[:3]
    # A farm id no registration uses, made up for the test.
    unknown = "0x" + "f" * 64
    got = reports.farm_pool_lookup(spark, sf001, pool_ids=known + [unknown, known[0]])
    assert rows_of(got) == records([(i, full[i]) for i in known] + [(unknown, None)])


def test_lookups_on_odd_rows(spark, odd):
    # A registration without an id cannot be asked for by id; every other id resolves as in the full table.
    full = {r["pool_id"]: r["lp_token_address"] for r in reports.farm_pool_lookup(spark, odd).collect()}
    ids = sorted(i for i in full if i is not None)
    assert rows_of(reports.farm_pool_lookup(spark, odd, pool_ids=ids)) == records((i, full[i]) for i in ids)
    prices = {r["pair"]: r["lp_token_price"] for r in reports.lp_fair_price(spark, odd, as_of=CLOSE).collect()}
    pairs = sorted(prices)
    assert rows_of(reports.lp_fair_price(spark, odd, as_of=CLOSE, pairs=pairs)) == records(prices.items())

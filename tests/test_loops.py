"""Swap loops against a plain search that simulates every swap."""

from __future__ import annotations

import itertools
import random

import pytest

from poolscope.plans.loops import swap_loops
from tests.helpers import addr

FEE = 0.003


def swapped(x: float, route: list[tuple[float, float]]) -> float:
    for given, returned in route:
        x = (1 - FEE) * x * returned / (given + (1 - FEE) * x)
    return x


def test_swap_loops_match_a_plain_search(spark):
    draw = random.Random(11)
    tokens = [addr(1, n) for n in range(9)]
    worth = {token: draw.uniform(1, 9) for token in tokens}
    pairs = []
    for n in range(30):
        a, b = draw.sample(tokens, 2) if n % 3 else (tokens[4], draw.choice(tokens))  # one token is in many pairs
        size = draw.uniform(1e6, 1e8)
        pairs.append((addr(2, n), a, b, int(size / worth[a]), int(size / worth[b] * draw.uniform(0.95, 1.05))))
    pairs += [(addr(2, 90), tokens[0], tokens[1], 0, 5), (addr(2, 91), tokens[0], tokens[1], None, 5)]

    best = {}
    for pair, a, b, ra, rb in pairs:
        if ra and rb and a != b:
            for x, y, given, returned in ((a, b, ra, rb), (b, a, rb, ra)):
                best[x, y] = min(best.get((x, y), (9e99,)), (given / returned, pair, given, returned))
    expected = {}
    for n in (2, 3):
        for loop in itertools.permutations(tokens, n):
            legs = [best.get(leg) for leg in zip(loop, loop[1:] + loop[:1])]
            if loop[0] == min(loop) and all(legs):
                route = [leg[2:] for leg in legs]
                if swapped(1e-3, route) > 1e-3 * (1 + 1e-9):
                    expected[tuple("0x" + t.hex() for t in loop)] = (["0x" + leg[1].hex() for leg in legs], route)
    assert {len(loop) for loop in expected} == {2, 3}

    table = spark.createDataFrame(pairs, "pair binary, token0 binary, token1 binary, reserve0 long, reserve1 long")
    assets = spark.createDataFrame([(t, 2) for t in tokens[:8]] + [(tokens[0], 2)], "token_address binary, decimals int")
    got = {tuple(r["tokens"]): r for r in swap_loops(table, assets, FEE).collect()}
    assert got.keys() == expected.keys()
    for loop, (used, route) in expected.items():
        row = got[loop]
        assert row["pairs"] == used
        assert row["marginal_gain"] == pytest.approx(swapped(1e-3, route) / 1e-3 - 1, abs=1e-7)
        most = row["best_input"] * 100  # in the smallest unit, of which a token has 100
        gain = lambda x: swapped(x, route) - x
        assert row["profit"] * 100 == pytest.approx(gain(most), rel=1e-6)
        assert gain(most) >= max(gain(most * 0.99), gain(most * 1.01))
    assert swap_loops(table.limit(0), assets, FEE).count() == 0

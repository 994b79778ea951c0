"""Approximate reports stay within their stated error of the exact answers on real snapshots."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from poolscope import reports
from poolscope.plans.investors import approx_distinct


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


def _within(estimate: int, exact: int) -> bool:
    """Within 5% of the exact count, or within 1 below 20."""
    return abs(estimate - exact) <= 1 if exact < 20 else abs(estimate - exact) <= 0.05 * exact


def test_approx_unique_investors(spark, location):
    exact = reports.unique_investors(spark, location).first()[0]
    estimate = reports.approx_unique_investors(spark, location).first()[0]
    assert exact > 0
    assert _within(estimate, exact)


def test_approx_investors_per_pool(spark, location):
    exact = {r[0]: r[1] for r in reports.investors_per_pool(spark, location).select("fund_address", "investors_per_fund").collect()}
    estimate = {r[0]: r[1] for r in reports.approx_investors_per_pool(spark, location).collect()}
    assert set(estimate) == set(exact)
    assert all(_within(estimate[k], exact[k]) for k in exact)


def test_approx_daily_active_investors(spark, location):
    exact = dict(reports.daily_active_investors(spark, location).collect())
    estimate = dict(reports.approx_daily_active_investors(spark, location).collect())
    assert set(estimate) == set(exact)
    assert all(_within(estimate[d], exact[d]) for d in exact)


def test_fund_value_quantiles_rank_error(spark, location):
    values = sorted(
        r[0] for r in reports.latest_fund_values(spark, location).filter("fund_value IS NOT NULL").select("fund_value").collect()
    )
    got = reports.fund_value_quantiles(spark, location).collect()
    assert [r["q"] for r in got] == [0.01, 0.25, 0.5, 0.75, 0.99]
    n = len(values)
    for q, value in got:
        assert value in values
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("rsd", [0.01, 0.02])
def test_approx_distinct_holds_its_bound_from_few_to_many(spark, rsd):
    sizes = [1, 7, 19, 150, 3_000, 60_000, 200_000]
    # Group g holds sizes[g] distinct 8-byte values, each repeated three times.
    size_of = F.element_at(F.array(*[F.lit(n) for n in sizes]), F.col("g").cast("int") + 1)
    groups = spark.range(len(sizes)).withColumnRenamed("id", "g")
    rows = groups.select("g", F.explode(F.sequence(F.lit(1), size_of)).alias("v"))
    values = rows.select("g", F.unhex(F.lpad(F.hex(F.col("g") * 1_000_000 + F.col("v")), 16, "0")).alias("value"))
    repeated = values.unionAll(values).unionAll(values).repartition(16)
    got = dict(repeated.groupBy("g").agg(approx_distinct("value", rsd).alias("n")).collect())
    for g, size in enumerate(sizes):
        assert _within(got[g], size), (size, got[g])

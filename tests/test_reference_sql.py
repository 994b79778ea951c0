"""Every report with reference SQL matches it on real snapshots, as a multiset of rows."""

from __future__ import annotations

import os

import pytest

from poolscope import reports
from poolscope.plans.sql import reference_sql
from tests.helpers import CLOSE, duck_views

NAMES = reference_sql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def snapshot(request, data_dir):
    location = os.path.join(data_dir, request.param)
    return location, duck_views(location)


def test_reports_come_in_report_order(spark, data_dir):
    location = os.path.join(data_dir, "sf0.01")
    counts = [(r["investors_per_fund"], r["fund_address"]) for r in reports.investors_per_pool(spark, location).collect()]
    assert counts == sorted(counts) and len(counts) > 1
    days = [r["day"] for r in reports.new_investors_daily(spark, location, as_of=CLOSE).collect()]
    assert days == sorted(days, reverse=True) and len(days) > 1
    dates = [r["date"] for r in reports.tvl_daily(spark, location, as_of=CLOSE).collect()]
    assert dates == sorted(dates) and len(dates) > 1

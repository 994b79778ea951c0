"""The dashboard's reports, computed together and published together.

Each run writes its reports into a folder of its own, from table files listed once at its start and as of one time. Only
when all are written does it add one file to ``published``, which names that folder. Readers follow the newest entry, so
they see all reports of one run, and those of the last finished run if a later one fails. Folders of earlier runs stay, for
readers that still use them, until whoever owns ``output`` removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.config import POOL_NAMESPACE, START_DATE
from poolscope.plans import catalog, contracts, farms, investors, pricing, tvl
from poolscope.reports import utc_now
from poolscope.session import work_dir
from poolscope.sources.tables import Tables
from poolscope.streaming.upsert import read_or_empty

PUBLISHED = "run bigint, folder string, report string, row_count bigint"


def dashboard_reports(spark: SparkSession, location: str, start_date: dt.date, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The reports of the dashboard over the files that the tables have now."""
    t = Tables(spark, location)
    pools, txs, logs = t.fund_creations, t.chain_txs, t.event_logs
    return {
        "pool_catalog": catalog.pool_catalog(pools),
        "unique_managers": catalog.unique_managers(pools),
        "unique_investors": investors.unique_investors(pools, txs),
        "investors_per_pool": investors.investors_per_pool(pools, txs),
        "new_investors_daily": investors.new_investors_daily(spark, pools, txs, start_date, as_of),
        "new_investor_windows": investors.new_investor_windows(spark, pools, txs, start_date, as_of),
        "pool_assets": catalog.pool_assets(pools),
        "tvl_total": tvl.tvl_total(pools, logs),
        "tvl_daily": tvl.tvl_daily(spark, pools, logs, start_date, as_of),
        "namespace_contracts": contracts.namespace_contracts(t.contract_catalog, POOL_NAMESPACE),
        "farm_pool_lookup": farms.farm_pool_lookup(logs),
        "lp_fair_price": pricing.lp_fair_price(
            t.dex_pairs, t.token_assets, t.usd_quotes, t.supply_calls, t.reserve_syncs, logs, as_of
        ),
    }


def newest_run(spark: SparkSession, output: str) -> tuple[int, str | None]:
    """Number and folder of the newest published run; 0 and None before the first."""
    newest = read_or_empty(spark, f"{output}/published", PUBLISHED).agg(F.max(F.struct("run", "folder")).alias("newest")).first()["newest"]
    return (newest["run"], newest["folder"]) if newest else (0, None)


def refresh_dashboard(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    start_date: dt.date = START_DATE,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Write and publish all reports of the dashboard; returns ``report, row_count``."""
    output = output or work_dir(spark, "refresh_dashboard")
    folder = f"run-{uuid.uuid4().hex[:12]}"
    rows = []
    for name, report in dashboard_reports(spark, location, start_date, as_of or utc_now()).items():
        path = f"{output}/{folder}/{name}"
        report.write.parquet(path)
        rows.append((name, spark.read.schema(report.schema).parquet(path).count()))
    run = newest_run(spark, output)[0] + 1
    entry = spark.createDataFrame([(run, folder, *row) for row in rows], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{output}/published")  # one file, which appears as a whole
    return entry.select("report", "row_count")


def read_dashboard(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The reports of the newest published run by name; none before the first."""
    run, folder = newest_run(spark, output)
    names = read_or_empty(spark, f"{output}/published", PUBLISHED).where((F.col("run") == run) & (F.col("folder") == folder))
    return {row["report"]: spark.read.parquet(f"{output}/{folder}/{row['report']}") for row in names.select("report").collect()}

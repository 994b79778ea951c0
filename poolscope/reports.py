"""Report jobs over one snapshot folder of chain tables.

Each function takes a session and the folder holding the tables
(``<location>/<table>.parquet``) and returns the report as a DataFrame.
Reports that depend on time take ``as_of`` (a UTC ``datetime``) and
``start_date``. Without ``as_of``, a report is taken at the current time; pass
it to get the same answer again later, or a report on an older snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.config import MIN_SIMILARITY, NATIVE_SYMBOL, POOL_NAMESPACE, RANGE_DAYS, START_DATE, SWAP_FEE, WEEK_DAYS
from poolscope.functions.binary import among, hex_bytes, hex_text
from poolscope.plans import activity, catalog, contracts, farms, flows, gains, investors, loading, loops, managers, overlap, pricing, transactions, tvl
from poolscope.session import work_dir, written
from poolscope.sources.tables import Tables, load_table


def utc_now() -> dt.datetime:
    """The current time in UTC, without a time zone, as ``as_of`` takes it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


# Catalog


def pool_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Successfully created pools with name, symbol, manager and canonical asset JSON."""
    return catalog.pool_catalog(Tables(spark, location).fund_creations)


def unique_managers(spark: SparkSession, location: str) -> DataFrame:
    """Number of distinct managers of successfully created pools."""
    return catalog.unique_managers(Tables(spark, location).fund_creations)


def successful_pools(spark: SparkSession, location: str) -> DataFrame:
    """Distinct addresses of successfully created pools."""
    from poolscope.operators.pools import successful_pools as pools

    return pools(Tables(spark, location).fund_creations).select(hex_text("fund_address").alias("fund_address"))


def pool_asset_rows(spark: SparkSession, location: str) -> DataFrame:
    """One row per supported-asset entry of each pool."""
    return catalog.pool_asset_rows(Tables(spark, location).fund_creations)


def assets_per_pool(spark: SparkSession, location: str) -> DataFrame:
    """Array of supported assets of each pool."""
    return catalog.assets_per_pool(Tables(spark, location).fund_creations)


def pool_assets(spark: SparkSession, location: str) -> DataFrame:
    """All pools' supported assets in one array, repeats kept."""
    return catalog.pool_assets(Tables(spark, location).fund_creations)


def pools_per_asset(spark: SparkSession, location: str) -> DataFrame:
    """Number of pools supporting each asset."""
    return catalog.pools_per_asset(Tables(spark, location).fund_creations)


def load_fund_creations(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Clean typed table of pool-creation calls, written with its quarantine.

    Writes ``<output>/fund_creations`` (one row per call) and
    ``<output>/fund_creations_quarantine`` (asset list not a JSON array), and
    returns the written table. ``output`` defaults to a new folder under the
    session's checkpoint root.
    """
    output = output or work_dir(spark, "load_fund_creations")
    clean = loading.clean_fund_creations(Tables(spark, location).fund_creations)
    loading.write_table(loading.fund_creation_quarantine(clean), f"{output}/fund_creations_quarantine")
    loading.write_table(clean.drop("supported_assets"), f"{output}/fund_creations")
    return spark.read.parquet(f"{output}/fund_creations")


# Contracts


def namespace_contracts(spark: SparkSession, location: str, namespace: str = POOL_NAMESPACE) -> DataFrame:
    """Decoded contracts registered under one namespace."""
    return contracts.namespace_contracts(Tables(spark, location).contract_catalog, namespace)


def contract_catalog_summary(spark: SparkSession, location: str) -> DataFrame:
    """Decoded contracts per namespace, with repeats and dynamic registrations."""
    return contracts.contract_catalog_summary(Tables(spark, location).contract_catalog)


# Investors


def pool_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Successful transactions sent to any pool."""
    t = Tables(spark, location)
    return investors.pool_transaction_report(t.fund_creations, t.chain_txs)


def unique_investors(spark: SparkSession, location: str) -> DataFrame:
    """Distinct investors of all time."""
    t = Tables(spark, location)
    return investors.unique_investors(t.fund_creations, t.chain_txs)


def investors_per_pool(spark: SparkSession, location: str) -> DataFrame:
    """Distinct investors of each pool."""
    t = Tables(spark, location)
    return investors.investors_per_pool(t.fund_creations, t.chain_txs)


def linked_investors(spark: SparkSession, location: str) -> DataFrame:
    """Investors grouped by transfers between their accounts, to count owners rather than accounts."""
    t = Tables(spark, location)
    return investors.linked_investors(t.fund_creations, t.chain_txs)


def investor_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Share of each pool's transactions sent by its busiest 1% of investors."""
    t = Tables(spark, location)
    return investors.investor_concentration(t.fund_creations, t.chain_txs)


def pool_new_investors_daily(spark: SparkSession, location: str) -> DataFrame:
    """Accounts first seen by each pool on each day."""
    t = Tables(spark, location)
    return investors.pool_new_investors_daily(t.fund_creations, t.chain_txs)


def pool_monthly_retention(spark: SparkSession, location: str) -> DataFrame:
    """Active, new and retained investors of each pool per month."""
    t = Tables(spark, location)
    return investors.pool_monthly_retention(t.fund_creations, t.chain_txs)


def investor_days(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (account, day) pairs of pool activity."""
    t = Tables(spark, location)
    return investors.investor_days(t.fund_creations, t.chain_txs)


def daily_active_investors(spark: SparkSession, location: str) -> DataFrame:
    """Distinct accounts transacting with pools per day."""
    t = Tables(spark, location)
    return investors.daily_active_investors(t.fund_creations, t.chain_txs)


def calendar_activity(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Calendar days with their active accounts, idle days kept."""
    t = Tables(spark, location)
    return investors.calendar_activity(spark, t.fund_creations, t.chain_txs, start_date, as_of or utc_now())


def investor_first_seen(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Earliest calendar day each account used a pool."""
    t = Tables(spark, location)
    return investors.investor_first_seen(t.fund_creations, t.chain_txs, start_date, as_of or utc_now())


def new_investors_daily(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Accounts first seen on each calendar day."""
    t = Tables(spark, location)
    return investors.new_investors_daily(spark, t.fund_creations, t.chain_txs, start_date, as_of or utc_now())


def new_investor_windows(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Accounts first seen two days ago, in the last 7 and in the last 30 days."""
    t = Tables(spark, location)
    return investors.new_investor_windows(spark, t.fund_creations, t.chain_txs, start_date, as_of or utc_now())


def pool_activity_daily(spark: SparkSession, location: str) -> DataFrame:
    """Distinct transactions and active investors of each pool per day."""
    t = Tables(spark, location)
    return activity.pool_activity_daily(t.fund_creations, t.chain_txs)


def pool_overview(spark: SparkSession, location: str) -> DataFrame:
    """One row per pool: catalog facts, investors, transactions and current value."""
    t = Tables(spark, location)
    return activity.pool_overview(t.fund_creations, t.chain_txs, t.event_logs)


def dormant_pools(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Pools without a successful transaction in the 30 days before ``as_of``."""
    t = Tables(spark, location)
    return activity.dormant_pools(t.fund_creations, t.chain_txs, t.event_logs, as_of or utc_now())


def recent_cohort(
    spark: SparkSession,
    location: str,
    start_date: dt.date = START_DATE,
    as_of: dt.datetime | None = None,
    n_days: int = WEEK_DAYS,
) -> DataFrame:
    """Accounts first seen within the last ``n_days`` days."""
    t = Tables(spark, location)
    return investors.recent_cohort(t.fund_creations, t.chain_txs, start_date, as_of or utc_now(), n_days)


def approx_unique_investors(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct investors of all time."""
    t = Tables(spark, location)
    return investors.approx_unique_investors(t.fund_creations, t.chain_txs)


def approx_investors_per_pool(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct investors of each pool."""
    t = Tables(spark, location)
    return investors.approx_investors_per_pool(t.fund_creations, t.chain_txs)


def approx_daily_active_investors(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct accounts per day."""
    t = Tables(spark, location)
    return investors.approx_daily_active_investors(t.fund_creations, t.chain_txs)


def monthly_investor_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Investors by first month, counted in each later month they were active."""
    t = Tables(spark, location)
    return investors.monthly_investor_cohorts(t.fund_creations, t.chain_txs)


def investor_pool_counts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct pools, first and last time and transactions of each investor."""
    t = Tables(spark, location)
    return investors.investor_pool_counts(t.fund_creations, t.chain_txs)


# TVL


def decode_value_events(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Every pool deposit and withdrawal with its decoded fund value, written with its quarantine.

    Writes ``<output>/value_events`` and ``<output>/value_events_quarantine`` (payload too short to hold the value),
    and returns the written table. ``output`` defaults to a new folder under the session's checkpoint root.
    """
    output = output or work_dir(spark, "decode_value_events")
    t = Tables(spark, location)
    loading.write_table(tvl.decode_value_events(t.fund_creations, t.event_logs), f"{output}/value_events")
    decoded = spark.read.parquet(f"{output}/value_events")
    loading.write_table(tvl.short_payload_events(decoded), f"{output}/value_events_quarantine")
    return decoded


def pool_event_logs(spark: SparkSession, location: str) -> DataFrame:
    """Logs emitted by pools, with the pool's name."""
    t = Tables(spark, location)
    return tvl.pool_event_logs(t.fund_creations, t.event_logs)


def latest_fund_values(spark: SparkSession, location: str) -> DataFrame:
    """Each pool's most recent reported fund value."""
    t = Tables(spark, location)
    return tvl.latest_fund_values(t.fund_creations, t.event_logs)


def tvl_total(spark: SparkSession, location: str) -> DataFrame:
    """Total value locked now."""
    t = Tables(spark, location)
    return tvl.tvl_total(t.fund_creations, t.event_logs)


def pool_flows_daily(spark: SparkSession, location: str) -> DataFrame:
    """Deposits and withdrawals per pool and UTC day."""
    t = Tables(spark, location)
    return tvl.pool_flows_daily(t.fund_creations, t.event_logs)


def pool_daily_close(spark: SparkSession, location: str) -> DataFrame:
    """Each pool's closing fund value per reporting day."""
    t = Tables(spark, location)
    return tvl.pool_daily_close(t.fund_creations, t.event_logs)


def pool_value_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Daily closes with the pool's next reporting day."""
    t = Tables(spark, location)
    return tvl.pool_value_intervals(t.fund_creations, t.event_logs)


def pool_max_drawdown(spark: SparkSession, location: str) -> DataFrame:
    """Each pool's largest fall of its daily close from an earlier peak."""
    t = Tables(spark, location)
    return tvl.pool_max_drawdown(t.fund_creations, t.event_logs)


def pool_value_changes(spark: SparkSession, location: str) -> DataFrame:
    """Each pool's daily close with its previous close and the change."""
    t = Tables(spark, location)
    return tvl.pool_value_changes(t.fund_creations, t.event_logs)


def pool_value_daily(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Each pool's value on every calendar day, carried forward."""
    t = Tables(spark, location)
    return tvl.pool_value_daily(t.fund_creations, t.event_logs, start_date, as_of or utc_now())


def tvl_daily(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """TVL at the close of each calendar day, oldest first."""
    t = Tables(spark, location)
    return tvl.tvl_daily(spark, t.fund_creations, t.event_logs, start_date, as_of or utc_now()).orderBy("date")


def pool_tvl_share_daily(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Each pool's value and share of the day's TVL on every calendar day it holds a value."""
    t = Tables(spark, location)
    return tvl.pool_tvl_share_daily(spark, t.fund_creations, t.event_logs, start_date, as_of or utc_now())


def tvl_by_manager(spark: SparkSession, location: str) -> DataFrame:
    """Current value locked per manager."""
    t = Tables(spark, location)
    return tvl.tvl_by_manager(t.fund_creations, t.event_logs)


def manager_summary(spark: SparkSession, location: str) -> DataFrame:
    """Pools, valued pools, current TVL and distinct investors of each manager."""
    t = Tables(spark, location)
    return managers.manager_summary(t.fund_creations, t.chain_txs, t.event_logs)


def top_pools_by_tvl(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The ``k`` pools with the largest current fund value."""
    t = Tables(spark, location)
    return tvl.top_pools_by_tvl(t.fund_creations, t.event_logs, k)


def fund_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate quantiles of the pools' latest fund values."""
    t = Tables(spark, location)
    return tvl.fund_value_quantiles(t.fund_creations, t.event_logs)


# Pricing


def quotes_at_minute(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Quotes stamped exactly at the pricing minute."""
    return pricing.quotes_at_minute(Tables(spark, location).usd_quotes, as_of or utc_now())


def listed_quotes(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Quotes at the pricing minute of listed symbols."""
    t = Tables(spark, location)
    return pricing.listed_quotes(t.usd_quotes, t.token_assets, as_of or utc_now())


def unquoted_assets(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Listed symbols without a quote at the pricing minute."""
    t = Tables(spark, location)
    return pricing.unquoted_assets(t.usd_quotes, t.token_assets, as_of or utc_now())


def price_book(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """USD price per listed symbol with the stable-coin peg."""
    t = Tables(spark, location)
    return pricing.price_book(t.usd_quotes, t.token_assets, as_of or utc_now())


def pair_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Symbol and decimals of both tokens of every pair."""
    t = Tables(spark, location)
    return pricing.pair_tokens(t.dex_pairs, t.token_assets)


def pair_token_prices(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """USD price of both tokens of every pair."""
    t = Tables(spark, location)
    return pricing.pair_token_prices(t.dex_pairs, t.token_assets, t.usd_quotes, as_of or utc_now())


def latest_supply(spark: SparkSession, location: str) -> DataFrame:
    """Latest LP-token supply of every pair."""
    return pricing.latest_supply(Tables(spark, location).supply_calls)


def chain_head(spark: SparkSession, location: str) -> DataFrame:
    """Highest block number over all logs."""
    return pricing.chain_head(Tables(spark, location).event_logs)


def recent_reserve_syncs(spark: SparkSession, location: str) -> DataFrame:
    """Reserve syncs of the last 10,000 blocks before the chain head."""
    t = Tables(spark, location)
    return pricing.recent_reserve_syncs(t.reserve_syncs, t.event_logs)


def latest_reserves(spark: SparkSession, location: str) -> DataFrame:
    """Latest fresh reserves of every pair."""
    t = Tables(spark, location)
    return pricing.latest_reserves(t.reserve_syncs, t.event_logs)


def scaled_reserves(spark: SparkSession, location: str) -> DataFrame:
    """Latest fresh reserves in whole token units."""
    t = Tables(spark, location)
    return pricing.scaled_reserves(t.reserve_syncs, t.event_logs, t.dex_pairs, t.token_assets)


def pair_state(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Token prices, scaled fresh reserves and latest supply per pair."""
    t = Tables(spark, location)
    return pricing.pair_state(
        t.dex_pairs, t.token_assets, t.usd_quotes, t.supply_calls, t.reserve_syncs, t.event_logs,
        as_of or utc_now(),
    )


def lp_fair_price(
    spark: SparkSession, location: str, as_of: dt.datetime | None = None, pairs: list[str] | None = None
) -> DataFrame:
    """Fair USD price of one LP token of every pair, or of the ``pairs`` given as ``0x`` hex.

    With ``pairs``, the pair, supply and reserve tables are cut to those
    pairs where they are read, so pricing a few pairs reads only their rows.
    """
    t = Tables(spark, location)
    dex_pairs, supply_calls, reserve_syncs = t.dex_pairs, t.supply_calls, t.reserve_syncs
    if pairs is not None:
        keys = [hex_bytes(p) for p in pairs]
        dex_pairs = dex_pairs.filter(among("pair", keys))
        supply_calls = supply_calls.filter(among("contract_address", keys))
        reserve_syncs = reserve_syncs.filter(among("contract_address", keys))
    return pricing.lp_fair_price(
        dex_pairs, t.token_assets, t.usd_quotes, supply_calls, reserve_syncs, t.event_logs,
        as_of or utc_now(),
    )


def pair_price_freshness(spark: SparkSession, location: str) -> DataFrame:
    """Block age of each pair's latest reserves and supply behind the chain head."""
    t = Tables(spark, location)
    return pricing.pair_price_freshness(t.dex_pairs, t.supply_calls, t.reserve_syncs, t.event_logs)


def lp_price_gaps(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Why each unpriced pair has no fair LP price."""
    t = Tables(spark, location)
    return pricing.lp_price_gaps(
        t.dex_pairs, t.token_assets, t.usd_quotes, t.supply_calls, t.reserve_syncs, t.event_logs,
        as_of or utc_now(),
    )


def reserve_price_history(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Fair LP price of every pair at the close of each day from its first sync on."""
    t = Tables(spark, location)
    return pricing.reserve_price_history(
        t.dex_pairs, t.token_assets, t.usd_quotes, t.supply_calls, t.reserve_syncs, start_date,
        as_of or utc_now(),
    )


def lp_price_returns(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Change of each pair's LP price since the last day on which it had one."""
    return pricing.lp_price_returns(reserve_price_history(spark, location, start_date, as_of).drop("reserves_date"))


def derived_token_prices(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """USD price of every listed token, through AMM pairs where it has no quote."""
    t = Tables(spark, location)
    return pricing.derived_token_prices(
        t.token_assets, t.usd_quotes, t.dex_pairs, t.reserve_syncs, t.event_logs, as_of or utc_now()
    )


def swap_loops(spark: SparkSession, location: str, fee: float = SWAP_FEE) -> DataFrame:
    """Loops of two or three swaps through AMM pairs that return more than was put in, at the latest fresh reserves."""
    t = Tables(spark, location)
    reserves = pricing.latest_reserves_binary(t.reserve_syncs, t.event_logs)
    pairs = t.dex_pairs.select("pair", "token0", "token1").distinct().join(reserves, "pair")
    return loops.swap_loops(pairs, t.token_assets, fee)


def load_usd_quotes(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Clean minute quotes, one price per symbol and minute, written with a conflict report.

    Writes ``<output>/usd_quotes`` and ``<output>/usd_quote_conflicts`` and
    returns the written table.
    """
    output = output or work_dir(spark, "load_usd_quotes")
    clean = loading.clean_usd_quotes(Tables(spark, location).usd_quotes)
    loading.write_table(clean, f"{output}/usd_quotes")
    written = spark.read.parquet(f"{output}/usd_quotes")
    loading.write_table(loading.quote_conflicts(written), f"{output}/usd_quote_conflicts")
    return written


# Deposits and withdrawals


def investor_returns(spark: SparkSession, location: str) -> DataFrame:
    """What each investor paid into a pool, took out and still holds, and the multiple earned."""
    return flows.investor_returns(Tables(spark, location).fund_flows)


def pool_investor_balances(spark: SparkSession, location: str) -> DataFrame:
    """Shares an investor holds in a pool after each of their deposits and withdrawals."""
    return flows.pool_investor_balances(Tables(spark, location).fund_flows)


def pool_performance(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Growth of one share of each pool over a week, a month, a year and since its start."""
    return flows.pool_performance(Tables(spark, location).fund_flows, as_of or utc_now())


def tvl_change_sources(
    spark: SparkSession, location: str, start_date: dt.date = START_DATE, as_of: dt.datetime | None = None
) -> DataFrame:
    """Each day's change of TVL, split into net deposits and the pools' own gains."""
    t = Tables(spark, location)
    return flows.tvl_change_sources(spark, t.fund_creations, t.event_logs, t.fund_flows, start_date, as_of or utc_now())


def realised_gains(spark: SparkSession, location: str) -> DataFrame:
    """Gain of each withdrawal on each deposit whose shares it sells, oldest first."""
    return gains.realised_gains(Tables(spark, location).fund_flows)


def money_weighted_returns(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Yearly growth of each investor's money over all pools."""
    return gains.money_weighted_returns(Tables(spark, location).fund_flows, as_of or utc_now())


def reconcile_flows(spark: SparkSession, location: str) -> DataFrame:
    """Deposits and withdrawals on which raw events and decoded flows disagree."""
    t = Tables(spark, location)
    return transactions.reconcile_flows(t.fund_creations, t.event_logs, t.fund_flows)


def transaction_usd_values(spark: SparkSession, location: str, symbol: str = NATIVE_SYMBOL) -> DataFrame:
    """What each transaction moved and cost in fees, in USD at the last price of the native coin, quoted as ``symbol``."""
    t = Tables(spark, location)
    return transactions.transaction_usd_values(t.chain_txs, t.usd_quotes, symbol)


def similar_pools(spark: SparkSession, location: str, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of pools that share many of their investors."""
    t = Tables(spark, location)
    return overlap.similar_pools(t.fund_creations, t.chain_txs, min_similarity)


def investors_by_range(
    spark: SparkSession, location: str, ranges: list[tuple[dt.date, dt.date]] | None = None,
    start_date: dt.date = START_DATE, as_of: dt.datetime | None = None,
) -> DataFrame:
    """About how many distinct investors each of ``ranges`` (first and last day) has.

    Without ``ranges``, those of ``RANGE_DAYS`` days that end on each day from ``start_date`` to ``as_of``.
    """
    if ranges is None:
        days = ((as_of or utc_now()).date() - start_date).days + 1
        ends = [start_date + dt.timedelta(days=k) for k in range(days)]
        ranges = [(end - dt.timedelta(days=n - 1), end) for end in ends for n in RANGE_DAYS]
    t = Tables(spark, location)
    summaries = written(overlap.daily_summaries(t.fund_creations, t.chain_txs), "investor-summaries")
    return overlap.investors_by_range(spark, summaries, ranges)


# Farms


def events_by_signature(spark: SparkSession, location: str) -> DataFrame:
    """The farm contract's LP-token registration events."""
    return farms.events_by_signature(Tables(spark, location).event_logs)


def farm_registry(spark: SparkSession, location: str) -> DataFrame:
    """Every LP-token registration by the farm contract."""
    return farms.farm_registry(Tables(spark, location).event_logs)


def farm_token_changes(spark: SparkSession, location: str) -> DataFrame:
    """Farm ids re-registered to a different LP token."""
    return farms.farm_token_changes(Tables(spark, location).event_logs)


def farm_pool_lookup(spark: SparkSession, location: str, pool_ids: list[str] | None = None) -> DataFrame:
    """LP token registered under each farm id, or under each of ``pool_ids`` (``0x`` hex).

    With ``pool_ids``, every requested id gets one row, with a NULL token if
    the farm never registered it, and only the logs of those ids are read.
    """
    logs = Tables(spark, location).event_logs
    if pool_ids is None:
        return farms.farm_pool_lookup(logs)
    keys = sorted(set(hex_bytes(i) for i in pool_ids))
    found = farms.farm_pool_lookup(logs.filter(among("topic2", keys)))
    requested = spark.createDataFrame([(k,) for k in keys], "pool_id binary").select(
        hex_text("pool_id").alias("pool_id")
    )
    return requested.join(found, "pool_id", "left")


def farm_lp_prices(spark: SparkSession, location: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fair USD price of the LP token behind each farm id."""
    t = Tables(spark, location)
    return farms.farm_lp_prices(
        t.event_logs, t.dex_pairs, t.token_assets, t.usd_quotes, t.supply_calls, t.reserve_syncs,
        as_of or utc_now(),
    )

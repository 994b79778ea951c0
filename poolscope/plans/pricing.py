"""Fair prices of AMM liquidity-provider (LP) tokens from reserves, supply and USD quotes.

The fair price of one LP token is ``2 * sqrt(r0 * r1) * sqrt(p0 * p1) / supply``,
with ``r`` the pair's reserves in whole tokens, ``p`` the tokens' USD prices
and ``supply`` the LP-token supply. It depends on the product of the reserves
only, so it resists reserve manipulation within one block. Every pair is
priced at once by joins; each input that is missing gives NULL.

Prices are keyed by symbol and taken at one exact minute, ``PRICE_LAG_MINUTES``
before the as-of minute; reserves must be from the last ``LOOKBACK_BLOCKS``
blocks before the chain head.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poolscope.config import LOOKBACK_BLOCKS, PEGGED_SYMBOLS, PRICE_LAG_MINUTES, VALUE_DECIMALS
from poolscope.functions.binary import hex_text, scaled_raw
from poolscope.functions.timecols import as_of_minute, utc_day
from poolscope.operators.calendar import forward_fill_daily, timestamp_lit
from poolscope.operators.events import latest_per_key
from poolscope.operators.lookup import small_side
from poolscope.session import written


def pricing_minute(as_of: dt.datetime) -> dt.datetime:
    """The one minute whose quotes price the tokens."""
    return as_of_minute(as_of, PRICE_LAG_MINUTES)


def quotes_at_minute(usd_quotes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct ``(symbol, price)`` quotes stamped exactly at the pricing minute.

    The minute is a literal, so the filter reaches the Parquet scan and skips
    row groups outside it.
    """
    minute = pricing_minute(as_of)
    return usd_quotes.filter(F.col("minute") == timestamp_lit(minute)).select("symbol", "minute", "price").distinct()


def listed_symbols(token_assets: DataFrame) -> DataFrame:
    """Distinct non-null symbols of the asset list (a curated list of a few hundred rows)."""
    return token_assets.filter(F.col("symbol").isNotNull()).select("symbol").distinct()


def listed_quotes(usd_quotes: DataFrame, token_assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct ``(symbol, price)`` at the pricing minute for symbols in the asset list."""
    quotes = quotes_at_minute(usd_quotes, as_of)
    return quotes.join(small_side(listed_symbols(token_assets)), "symbol", "left_semi").select("symbol", "price").distinct()


def unquoted_assets(usd_quotes: DataFrame, token_assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Listed symbols with no quote at the pricing minute."""
    quoted = quotes_at_minute(usd_quotes, as_of).select("symbol")
    return listed_symbols(token_assets).join(quoted, "symbol", "left_anti")


def _peg(symbol: Column) -> Column:
    expr = None
    for sym, price in PEGGED_SYMBOLS.items():
        expr = (F.when if expr is None else expr.when)(symbol == F.lit(sym), F.lit(price))
    return expr


def price_book(usd_quotes: DataFrame, token_assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """USD price per listed symbol: ``symbol, exchange_rate_usd, quoted``.

    The lowest quote at the pricing minute; an unquoted stable coin gets its
    peg, any other unquoted symbol NULL. A real quote beats the peg.
    """
    best = listed_quotes(usd_quotes, token_assets, as_of).groupBy("symbol").agg(F.min("price").alias("quote"))
    book = listed_symbols(token_assets).join(best, "symbol", "left")
    return book.select(
        "symbol",
        F.coalesce(F.col("quote"), _peg(F.col("symbol"))).alias("exchange_rate_usd"),
        F.col("quote").isNotNull().alias("quoted"),
    )


def distinct_pairs(dex_pairs: DataFrame) -> DataFrame:
    """One row per pair (rows equal in ``pair`` are copies)."""
    return dex_pairs.select("pair", "token0", "token1").dropDuplicates(["pair"])


def asset_list(token_assets: DataFrame) -> DataFrame:
    """One row per listed token address (identical repeated listings count once)."""
    return token_assets.select("token_address", "symbol", "decimals").dropDuplicates(["token_address"])


def pair_tokens_binary(dex_pairs: DataFrame, token_assets: DataFrame) -> DataFrame:
    """Pairs with symbol and decimals of both tokens (binary addresses).

    The asset list is a curated list that does not grow with the chain; it
    is broadcast to both lookups when its measured size allows.
    """
    assets = small_side(asset_list(token_assets))
    a0 = assets.select(F.col("token_address").alias("token0"), F.col("symbol").alias("symbol0"), F.col("decimals").alias("decimals0"))
    a1 = assets.select(F.col("token_address").alias("token1"), F.col("symbol").alias("symbol1"), F.col("decimals").alias("decimals1"))
    return (
        distinct_pairs(dex_pairs)
        .join(a0, "token0", "left")
        .join(a1, "token1", "left")
    ).select(
        "pair", "token0", "token1", "symbol0", "decimals0", "symbol1", "decimals1"
    )


def pair_tokens(dex_pairs: DataFrame, token_assets: DataFrame) -> DataFrame:
    """Symbol and decimals of both tokens of every pair; unlisted tokens give NULL."""
    pt = pair_tokens_binary(dex_pairs, token_assets)
    return pt.select(
        hex_text("pair").alias("pair"),
        hex_text("token0").alias("token0"),
        hex_text("token1").alias("token1"),
        "symbol0",
        "decimals0",
        "symbol1",
        "decimals1",
    )


def _with_prices(tokens: DataFrame, book: DataFrame) -> DataFrame:
    book = small_side(book.select("symbol", "exchange_rate_usd"))
    b0 = book.select(F.col("symbol").alias("symbol0"), F.col("exchange_rate_usd").alias("price0"))
    b1 = book.select(F.col("symbol").alias("symbol1"), F.col("exchange_rate_usd").alias("price1"))
    return tokens.join(b0, "symbol0", "left").join(b1, "symbol1", "left")


def pair_token_prices(
    dex_pairs: DataFrame, token_assets: DataFrame, usd_quotes: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """USD price of both tokens of every pair, looked up by symbol in the price book."""
    priced = _with_prices(pair_tokens_binary(dex_pairs, token_assets), price_book(usd_quotes, token_assets, as_of))
    return priced.select(hex_text("pair").alias("pair"), "price0", "price1")


def latest_supply_binary(supply_calls: DataFrame) -> DataFrame:
    """``pair`` (binary), ``supply`` decimal(38,18): the latest call's output, failed calls included."""
    latest = latest_per_key(supply_calls, ["contract_address"], ["call_block_number", "call_index"])
    return latest.select(F.col("contract_address").alias("pair"), scaled_raw("output_0", VALUE_DECIMALS).alias("supply"))


def latest_supply(supply_calls: DataFrame) -> DataFrame:
    """Latest recorded LP-token supply of every pair, with no age limit."""
    return latest_supply_binary(supply_calls).select(hex_text("pair").alias("pair"), "supply")


def chain_head(event_logs: DataFrame) -> DataFrame:
    """One row: the highest block number over all logs; NULL if there are none."""
    return event_logs.agg(F.max("block_number").alias("block_number"))


def recent_syncs_binary(reserve_syncs: DataFrame, event_logs: DataFrame, lookback: int = LOOKBACK_BLOCKS) -> DataFrame:
    """Reserve syncs strictly after ``head - lookback``; none if there are no logs.

    The head is computed once, up front, so the cut is a literal that reaches
    the Parquet scan: row groups of older blocks are skipped, not read and
    filtered.
    """
    head = chain_head(event_logs).first()["block_number"]
    if head is None:
        return reserve_syncs.filter(F.lit(False))
    return reserve_syncs.filter(F.col("evt_block_number") > F.lit(head - lookback))


def recent_reserve_syncs(reserve_syncs: DataFrame, event_logs: DataFrame, lookback: int = LOOKBACK_BLOCKS) -> DataFrame:
    """The pair reserve syncs of the last ``lookback`` blocks before the chain head."""
    return recent_syncs_binary(reserve_syncs, event_logs, lookback).select(
        hex_text("contract_address").alias("pair"), "evt_block_number", "evt_index", "reserve0", "reserve1"
    )


def latest_reserves_binary(reserve_syncs: DataFrame, event_logs: DataFrame, lookback: int = LOOKBACK_BLOCKS) -> DataFrame:
    """Latest fresh sync per pair (binary ``pair``), ordered by block then index."""
    recent = recent_syncs_binary(reserve_syncs, event_logs, lookback)
    latest = latest_per_key(recent, ["contract_address"], ["evt_block_number", "evt_index"])
    return latest.select(F.col("contract_address").alias("pair"), "reserve0", "reserve1", "evt_block_number")


def latest_reserves(reserve_syncs: DataFrame, event_logs: DataFrame, lookback: int = LOOKBACK_BLOCKS) -> DataFrame:
    """Most recent reserves of every pair among syncs of the last ``lookback`` blocks."""
    return latest_reserves_binary(reserve_syncs, event_logs, lookback).select(
        hex_text("pair").alias("pair"), "reserve0", "reserve1", "evt_block_number"
    )


def _scaled(raw: str, decimals: str) -> Column:
    return F.col(raw).cast("double") / F.pow(F.lit(10.0), F.col(decimals).cast("double"))


def scaled_reserves_binary(tokens: DataFrame, reserves: DataFrame) -> DataFrame:
    """Reserves in whole tokens for pairs in both inputs; unknown decimals give NULL."""
    return tokens.join(reserves, "pair").select(
        "pair", _scaled("reserve0", "decimals0").alias("r0"), _scaled("reserve1", "decimals1").alias("r1")
    )


def scaled_reserves(
    reserve_syncs: DataFrame, event_logs: DataFrame, dex_pairs: DataFrame, token_assets: DataFrame
) -> DataFrame:
    """Each listed pair's latest fresh reserves in whole token units."""
    scaled = scaled_reserves_binary(
        pair_tokens_binary(dex_pairs, token_assets), latest_reserves_binary(reserve_syncs, event_logs)
    )
    return scaled.select(hex_text("pair").alias("pair"), "r0", "r1")


def pair_state_binary(
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    event_logs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Per pair, side by side: tokens, prices, scaled fresh reserves and latest supply."""
    tokens = pair_tokens_binary(dex_pairs, token_assets)
    priced = _with_prices(tokens, price_book(usd_quotes, token_assets, as_of))
    reserves = latest_reserves_binary(reserve_syncs, event_logs)
    supply = latest_supply_binary(supply_calls)
    state = priced.join(reserves, "pair", "left").join(supply, "pair", "left")
    return state.select(
        "pair",
        "symbol0",
        "decimals0",
        "symbol1",
        "decimals1",
        "price0",
        "price1",
        F.col("reserve0").isNotNull().alias("has_reserves"),
        _scaled("reserve0", "decimals0").alias("r0"),
        _scaled("reserve1", "decimals1").alias("r1"),
        F.col("supply").cast("double").alias("supply"),
    )


def pair_state(
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    event_logs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Per pair: ``price0, price1, r0, r1, supply``, NULL wherever a part is missing."""
    state = pair_state_binary(dex_pairs, token_assets, usd_quotes, supply_calls, reserve_syncs, event_logs, as_of)
    return state.select(hex_text("pair").alias("pair"), "price0", "price1", "r0", "r1", "supply")


def fair_price(r0: Column, r1: Column, p0: Column, p1: Column, supply: Column) -> Column:
    """``2 * sqrt(r0 r1) * sqrt(p0 p1) / supply``; NULL for zero supply or a negative product."""
    rr, pp = r0 * r1, p0 * p1
    ok = (supply != 0) & (rr >= 0) & (pp >= 0)
    return F.when(ok, F.lit(2.0) * F.sqrt(rr) * F.sqrt(pp) / supply)


def lp_prices_binary(state: DataFrame) -> DataFrame:
    """``pair`` (binary), ``lp_token_price`` from a pair state."""
    return state.select("pair", fair_price(F.col("r0"), F.col("r1"), F.col("price0"), F.col("price1"), F.col("supply")).alias("lp_token_price"))


def lp_fair_price(
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    event_logs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """Fair USD price of one LP token of every pair; NULL if any input is missing."""
    state = pair_state_binary(dex_pairs, token_assets, usd_quotes, supply_calls, reserve_syncs, event_logs, as_of)
    return lp_prices_binary(state).select(hex_text("pair").alias("pair"), "lp_token_price")


def lp_price_gaps(
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    event_logs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """For every pair without a fair price, the first missing input (``reason``)."""
    state = pair_state_binary(dex_pairs, token_assets, usd_quotes, supply_calls, reserve_syncs, event_logs, as_of)
    price = fair_price(F.col("r0"), F.col("r1"), F.col("price0"), F.col("price1"), F.col("supply"))
    unlisted = (
        F.col("symbol0").isNull() | F.col("decimals0").isNull() | F.col("symbol1").isNull() | F.col("decimals1").isNull()
    )
    reason = (
        F.when(unlisted, "unlisted_token")
        .when(F.col("price0").isNull() | F.col("price1").isNull(), "no_price")
        .when(~F.col("has_reserves"), "no_fresh_reserves")
        .when(F.col("supply").isNull(), "no_supply")
        .when(F.col("supply") == 0, "zero_supply")
        .otherwise("invalid")
    )
    return state.filter(price.isNull()).select(hex_text("pair").alias("pair"), reason.alias("reason"))


def pair_price_freshness(
    dex_pairs: DataFrame, supply_calls: DataFrame, reserve_syncs: DataFrame, event_logs: DataFrame,
    lookback: int = LOOKBACK_BLOCKS,
) -> DataFrame:
    """How current the inputs of each pair's fair price are, in blocks behind the chain head.

    Columns: ``pair, head_block, sync_block, sync_age_blocks, reserves_fresh,
    supply_block, supply_age_blocks``. ``sync_block`` is the pair's latest
    reserve sync of any age and ``reserves_fresh`` says whether it lies within
    ``lookback`` blocks of the head (only then does the pair get a price);
    ``supply_block`` is its latest supply call. A missing input gives NULLs.
    """
    head = chain_head(event_logs).first()["block_number"]
    syncs = reserve_syncs.groupBy(F.col("contract_address").alias("pair")).agg(
        F.max("evt_block_number").alias("sync_block")
    )
    supplies = supply_calls.groupBy(F.col("contract_address").alias("pair")).agg(
        F.max("call_block_number").alias("supply_block")
    )
    state = distinct_pairs(dex_pairs).select("pair").join(syncs, "pair", "left").join(supplies, "pair", "left")
    head_lit = F.lit(head).cast("long")
    return state.select(
        hex_text("pair").alias("pair"),
        head_lit.alias("head_block"),
        "sync_block",
        (head_lit - F.col("sync_block")).alias("sync_age_blocks"),
        (F.col("sync_block") > head_lit - F.lit(lookback)).alias("reserves_fresh"),
        "supply_block",
        (head_lit - F.col("supply_block")).alias("supply_age_blocks"),
    )


def daily_pair_inputs(reserve_syncs: DataFrame, supply_calls: DataFrame, start_date: dt.date, end: dt.date) -> DataFrame:
    """Reserves and supply of every pair on each day from its first sync on: the latest dated up to that day.

    Columns: ``pair, date, reserves_date, reserve0, reserve1, supply``. One aggregation leaves a row per pair and
    day with news; the latest of each input carries over these rows, and each holds until the next.
    """
    syncs = reserve_syncs.select(
        F.col("contract_address").alias("pair"),
        utc_day("evt_block_time").alias("date"),
        F.struct("evt_block_number", "evt_index", utc_day("evt_block_time").alias("reserves_date"), "reserve0", "reserve1").alias("sync"),
    )
    calls = supply_calls.select(
        F.col("contract_address").alias("pair"),
        utc_day("call_block_time").alias("date"),
        F.struct("call_block_number", "call_index", "output_0").alias("call"),
    )
    news = syncs.unionByName(calls, allowMissingColumns=True).filter(F.col("date") <= F.lit(end))
    closes = news.groupBy("pair", "date").agg(F.max("sync").alias("sync"), F.max("call").alias("call"))
    days = Window.partitionBy("pair").orderBy("date")
    held = closes.select(
        "pair", "date", F.max("sync").over(days).alias("sync"), F.max("call").over(days).alias("call"),
        F.lead("date").over(days).alias("next_available_date"),
    )
    daily = forward_fill_daily(held.filter(F.col("sync").isNotNull()), start_date, end)
    return daily.select(
        "pair", "date", "sync.reserves_date", "sync.reserve0", "sync.reserve1", scaled_raw("call.output_0").cast("double").alias("supply")
    )


def reserve_price_history(
    dex_pairs: DataFrame,
    token_assets: DataFrame,
    usd_quotes: DataFrame,
    supply_calls: DataFrame,
    reserve_syncs: DataFrame,
    start_date: dt.date,
    as_of: dt.datetime,
) -> DataFrame:
    """Fair LP price of every pair at the close of each day from its first sync on.

    Columns: ``pair, date, lp_token_price, reserves_date``. Reserves and supply hold until they change, and
    ``reserves_date`` tells how old the reserves are. Quotes don't carry over: a token takes the last quote of the
    day itself (the lowest, if several share the minute), a stable coin without one its peg, and any other has no price.
    """
    end = as_of.date()
    listed = small_side(listed_symbols(token_assets))
    day_after_end = timestamp_lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
    quotes = usd_quotes.filter(F.col("minute") < day_after_end).join(listed, "symbol", "left_semi").withColumn("date", utc_day("minute"))
    # A top-1 per symbol and day, kept per task before the shuffle.
    closes = latest_per_key(quotes, ["symbol", "date"], ["minute", -F.col("price")])
    state = daily_pair_inputs(reserve_syncs, supply_calls, start_date, end).join(pair_tokens_binary(dex_pairs, token_assets), "pair")
    for k in "01":
        quote = closes.select(F.col("symbol").alias(f"symbol{k}"), "date", F.col("price").alias(f"quote{k}"))
        state = state.join(quote, [f"symbol{k}", "date"], "left")
    p0, p1 = (F.coalesce(F.col(f"quote{k}"), _peg(F.col(f"symbol{k}"))) for k in "01")
    price = fair_price(_scaled("reserve0", "decimals0"), _scaled("reserve1", "decimals1"), p0, p1, F.col("supply"))
    return state.select(hex_text("pair").alias("pair"), "date", price.alias("lp_token_price"), "reserves_date")


def _real_price(price: Column) -> Column:
    """Whether a price is finite and above 0."""
    return (price > 0) & (price < F.lit(float("inf")))  # NaN counts as larger than infinity


def lp_price_returns(history: DataFrame) -> DataFrame:
    """Relative change of each pair's LP price since the last day on which it had one, from the price history."""
    days = Window.partitionBy("pair").orderBy("date")
    priced = history.filter(_real_price(F.col("lp_token_price"))).select(
        "pair", "date", F.col("lp_token_price").alias("price"),
        F.lag("date").over(days).alias("previous_date"), F.lag("lp_token_price").over(days).alias("previous"),
    )
    return priced.filter(F.col("previous_date").isNotNull()).select(
        "pair", "date", "price", "previous_date", (F.col("price") / F.col("previous") - 1).alias("change")
    )


def derived_token_prices(
    token_assets: DataFrame, usd_quotes: DataFrame, dex_pairs: DataFrame, reserve_syncs: DataFrame, event_logs: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """USD price of every listed token; one without a quote is priced by the AMM pairs it trades in.

    Columns: ``token_address, symbol, price_usd, hops, via_pair``. Starting from the quoted tokens, each round prices
    the tokens that trade against those of the round before, by the pair with the most money on the priced side.
    There are as many rounds as the longest chain of pairs from a quoted token.
    """
    tokens = pair_tokens_binary(dex_pairs, token_assets).filter("token0 <> token1")
    usable = scaled_reserves_binary(tokens, latest_reserves_binary(reserve_syncs, event_logs).filter("reserve0 > 0 and reserve1 > 0"))
    sides = usable.filter("r0 is not null and r1 is not null").join(tokens.select("pair", "token0", "token1"), "pair")
    trades = written(
        sides.selectExpr("pair", "token0 as token", "r0 as amount", "token1 as other", "r1 as other_amount").union(
            sides.selectExpr("pair", "token1", "r1", "token0", "r0")
        ),
        "token-trades",
    )
    assets = asset_list(token_assets)
    book = price_book(usd_quotes, token_assets, as_of).filter(_real_price(F.col("exchange_rate_usd")))
    latest = written(
        assets.join(book, "symbol").select(
            "token_address", F.col("exchange_rate_usd").alias("price_usd"), F.lit(0).alias("hops"), F.lit(None).cast("binary").alias("via_pair")
        ),
        "token-prices",
    )
    priced, hops = latest, 0
    while not latest.isEmpty():
        hops += 1
        money = F.col("other_amount") * F.col("price_usd")
        offers = trades.join(latest.select(F.col("token_address").alias("other"), "price_usd"), "other").join(
            priced.select(F.col("token_address").alias("token")), "token", "left_anti"
        )
        best = offers.groupBy("token").agg(F.min(F.struct((-money).alias("rank"), "pair", (money / F.col("amount")).alias("price"))).alias("best"))
        latest = written(
            best.select(F.col("token").alias("token_address"), F.col("best.price").alias("price_usd"), F.lit(hops).alias("hops"), F.col("best.pair").alias("via_pair")),
            "token-prices",
        )
        priced = priced.union(latest)
    return assets.join(priced, "token_address", "left").select(
        hex_text("token_address").alias("token_address"), "symbol", "price_usd", "hops", hex_text("via_pair").alias("via_pair")
    )

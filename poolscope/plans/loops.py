"""Loops of swaps through AMM pairs that return more than was put in.

A swap of ``x`` through a constant-product pair returns ``a*x / (b + c*x)``, and so do several in a row. A loop gains at the
margin if ``a > b``; what it gains at most, and with which input, follows from its three numbers.

Loops of three tokens are found from the token with the fewest neighbours. A token then has at most the square root of
twice the number of links to look at, also where one token is traded in a third of all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.operators.lookup import small_side
from poolscope.session import written


def swap(given: str, returned: str, fee: float, token: str) -> Column:
    """The swap of ``token`` through a pair, by its reserves. Of several, the smallest has the best price."""
    paid = F.lit(1 - fee)
    return F.struct(
        (F.col(given) / F.col(returned)).alias("price"), "pair", F.col(token).alias("token"),
        (paid * F.col(returned)).alias("a"), F.col(given).alias("b"), paid.alias("c"),
    )


def token_links(pairs: DataFrame, fee: float) -> DataFrame:
    """``low, high, up, down``: for each two tokens that some pair trades, the best swap from the lower one and back.

    ``pairs``: pair, token0, token1, reserve0, reserve1. Pairs with an empty reserve or twice the same token are left out.
    """
    by_token = F.col("token0") < F.col("token1")
    ordered = pairs.where("reserve0 > 0 AND reserve1 > 0 AND token0 != token1").select(
        "pair", F.least("token0", "token1").alias("low"), F.greatest("token0", "token1").alias("high"),
        F.when(by_token, F.col("reserve0")).otherwise(F.col("reserve1")).cast("double").alias("low_reserve"),
        F.when(by_token, F.col("reserve1")).otherwise(F.col("reserve0")).cast("double").alias("high_reserve"),
    )
    return ordered.groupBy("low", "high").agg(
        F.min(swap("low_reserve", "high_reserve", fee, "low")).alias("up"),
        F.min(swap("high_reserve", "low_reserve", fee, "high")).alias("down"),
    )


def triangles(links: DataFrame) -> DataFrame:
    """``swaps``: both ways around each three tokens that are linked with one another."""
    ends = links.select(F.explode(F.array("low", "high")).alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    n_low, n_high = (ends.select(F.col("token").alias(end), F.col("n").alias(f"n_{end}")) for end in ("low", "high"))
    low_first = F.struct("n_low", "low") < F.struct("n_high", "high")
    pick = lambda a, b: F.when(low_first, F.col(a)).otherwise(F.col(b))
    arms = links.join(n_low, "low").join(n_high, "high").select(
        pick("low", "high").alias("start"), pick("high", "low").alias("end"), pick("up", "down").alias("out"), pick("down", "up").alias("back")
    )
    first = arms.select("start", F.col("end").alias("low"), F.col("out").alias("out1"), F.col("back").alias("back1"))
    second = arms.select("start", F.col("end").alias("high"), F.col("out").alias("out2"), F.col("back").alias("back2"))
    closed = first.join(second, "start").where("low < high").join(links, ["low", "high"])
    return closed.select(F.explode(F.array(F.array("out1", "up", "back2"), F.array("out2", "down", "back1"))).alias("swaps"))


def swap_loops(pairs: DataFrame, token_assets: DataFrame, fee: float) -> DataFrame:
    """Loops of two or three swaps, each through the pair with the best price, that return more than was put in.

    Each loop stands once, from its lowest token address on. ``marginal_gain`` is the share gained by a tiny input.
    ``best_input`` gains most, namely ``profit``; both are in whole start tokens, NULL if its decimals aren't listed.
    """
    links = written(token_links(pairs, fee), "token-links")
    loops = links.select(F.array("up", "down").alias("swaps")).unionByName(triangles(links))
    product = lambda name: F.aggregate("swaps", F.lit(1.0), lambda all_, one: all_ * one[name])
    gaining = loops.where(product("a") > product("b"))

    tokens = F.col("swaps.token")
    place = F.array_position(tokens, F.array_min(tokens)).cast("int")
    turned = gaining.select(F.concat(F.slice("swaps", place, F.size("swaps")), F.slice("swaps", F.lit(1), place - 1)).alias("swaps"))
    nothing = F.struct(F.lit(1.0).alias("a"), F.lit(1.0).alias("b"), F.lit(0.0).alias("c"))
    in_a_row = lambda all_, one: F.struct(
        (all_["a"] * one["a"]).alias("a"), (all_["b"] * one["b"]).alias("b"), (one["b"] * all_["c"] + one["c"] * all_["a"]).alias("c")
    )
    whole = turned.select("swaps", F.col("swaps")[0]["token"].alias("token_address"), F.aggregate("swaps", nothing, in_a_row).alias("f"))
    decimals = small_side(token_assets.groupBy("token_address").agg(F.min("decimals").alias("decimals")))
    root_a, root_b, unit = F.sqrt("f.a"), F.sqrt("f.b"), F.pow(F.lit(10.0), F.col("decimals").cast("double"))
    return whole.join(decimals, "token_address", "left").select(
        F.transform("swaps.token", hex_text).alias("tokens"),
        F.transform("swaps.pair", hex_text).alias("pairs"),
        (F.col("f.a") / F.col("f.b") - 1).alias("marginal_gain"),
        (root_b * (root_a - root_b) / F.col("f.c") / unit).alias("best_input"),
        (F.pow(root_a - root_b, F.lit(2.0)) / F.col("f.c") / unit).alias("profit"),
    )

"""Pool, manager and asset catalogs from the pool factory's create calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.functions.jsontext import asset_elements, canonical_json


def pool_catalog(fund_creations: DataFrame) -> DataFrame:
    """Distinct successfully created pools with name, symbol, manager and asset JSON.

    Names are kept verbatim; the asset JSON is compared by value and output in
    one canonical compact form (invalid JSON is kept as text), so a re-decoded
    repeat of a call adds no row.
    """
    return (
        fund_creations.filter(F.col("call_success"))
        .select(
            hex_text("output_0").alias("fund_address"),
            F.col("_fundName").alias("fund_name"),
            F.col("_fundSymbol").alias("fund_symbol"),
            hex_text("_manager").alias("manager"),
            F.col("_managerName").alias("manager_name"),
            canonical_json("_supportedAssets").alias("supported_assets"),
        )
        .distinct()
    )


def unique_managers(fund_creations: DataFrame) -> DataFrame:
    """One row: number of distinct managers of successfully created pools."""
    return fund_creations.filter(F.col("call_success")).agg(F.count_distinct("_manager").alias("unique_managers"))


def pool_asset_rows(fund_creations: DataFrame) -> DataFrame:
    """One row per element of each distinct catalog row's asset array: ``pool_address, pos, asset``.

    ``asset`` is the element's ``asset`` text, NULL if absent; asset lists
    that are not JSON arrays give no rows.
    """
    catalog = pool_catalog(fund_creations)
    return catalog.select(
        F.col("fund_address").alias("pool_address"),
        F.posexplode(asset_elements("supported_assets")).alias("pos", "asset"),
    ).select("pool_address", F.col("pos").cast("int").alias("pos"), "asset")


def assets_per_pool(fund_creations: DataFrame) -> DataFrame:
    """Array of each pool's supported assets in position order, NULLs and repeats kept.

    Grouped per pool, so each group holds one pool's short asset list.
    """
    catalog = pool_catalog(fund_creations)
    rows = catalog.select(
        F.col("fund_address").alias("pool_address"),
        "supported_assets",
        F.posexplode(asset_elements("supported_assets")).alias("pos", "asset"),
    )
    gathered = rows.groupBy("pool_address").agg(
        F.array_sort(F.collect_list(F.struct("supported_assets", "pos", "asset"))).alias("items")
    )
    return gathered.select("pool_address", F.transform("items", lambda x: x["asset"]).alias("assets"))


def pool_assets(fund_creations: DataFrame) -> DataFrame:
    """One row holding every pool's assets in one array: pools by address, elements in order.

    Per-pool arrays are built in parallel; only the final concatenation runs
    in a single task, as a single array requires. No row if there is no
    element at all.
    """
    per_pool = assets_per_pool(fund_creations)
    gathered = per_pool.agg(F.array_sort(F.collect_list(F.struct("pool_address", "assets"))).alias("pools"))
    return gathered.select(F.flatten(F.transform("pools", lambda x: x["assets"])).alias("assets")).filter(
        F.size("assets") > 0
    )


def pools_per_asset(fund_creations: DataFrame) -> DataFrame:
    """How many distinct pools list each asset (asset text trimmed and lower-cased)."""
    rows = pool_asset_rows(fund_creations).select("pool_address", F.lower(F.trim("asset")).alias("asset"))
    return rows.filter(F.col("asset").isNotNull()).groupBy("asset").agg(F.count_distinct("pool_address").alias("pools"))

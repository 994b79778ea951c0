"""Loaders that turn raw decoded tables into clean typed tables.

Each loader returns the clean DataFrame and can write it, with its quarantine
or conflict report, as Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.binary import hex_text
from poolscope.functions.jsontext import json_array


# Order that picks one call among rows sharing a transaction hash.
_CALL_ORDER = [
    "call_block_number", "output_0", "_supportedAssets", "_manager", "_fundName", "_fundSymbol", "_managerName",
    "call_success", "call_block_time",
]


def _is_asset_object(element):
    """Whether a JSON array element is an object whose ``asset`` field is text."""
    return F.schema_of_variant(F.try_variant_get(element, "$.asset", "variant")) == F.lit("STRING")


def clean_fund_creations(fund_creations: DataFrame) -> DataFrame:
    """One row per pool-creation call (``call_tx_hash``), typed, with asset-list checks.

    ``asset_count`` is the number of elements of a valid JSON array (0 if
    empty), else NULL; ``assets_valid`` says whether every element is an object
    with a text ``asset`` field. Re-decoded repeats of a call differ only in
    JSON spacing and collapse into one row. If different calls share a hash,
    the lowest by block number, pool address and then the remaining fields
    keeps it, so the choice does not depend on file order; the ``min`` is
    combined map-side, so a hash repeated many times never gathers in one task.
    """
    arr = json_array("_supportedAssets")
    count = F.when(arr.isNotNull(), F.size(arr))
    calls = fund_creations.groupBy("call_tx_hash").agg(F.min(F.struct(*_CALL_ORDER)).alias("call")).select(
        "call_tx_hash", "call.*"
    )
    return calls.select(
        hex_text("call_tx_hash").alias("call_tx_hash"),
        hex_text("output_0").alias("fund_address"),
        hex_text("_manager").alias("manager"),
        F.col("_fundName").alias("fund_name"),
        F.col("_fundSymbol").alias("fund_symbol"),
        F.col("_managerName").alias("manager_name"),
        "call_success",
        "call_block_number",
        "call_block_time",
        count.cast("int").alias("asset_count"),
        (count.isNotNull() & F.coalesce(F.forall(arr, _is_asset_object), F.lit(False))).alias("assets_valid"),
        F.col("_supportedAssets").alias("supported_assets"),
    )


def fund_creation_quarantine(clean: DataFrame) -> DataFrame:
    """Calls whose asset list is not a JSON array (missing, truncated or a bare object)."""
    return clean.filter(F.col("asset_count").isNull())


def clean_usd_quotes(usd_quotes: DataFrame) -> DataFrame:
    """One price per (symbol, minute): the lowest, with ``n_quotes`` distinct prices seen.

    Symbols are compared exactly as stored; rows without a price are dropped.
    """
    return (
        usd_quotes.filter(F.col("price").isNotNull())
        .groupBy("symbol", "minute")
        .agg(F.min("price").alias("price"), F.count_distinct("price").cast("int").alias("n_quotes"))
    )


def quote_conflicts(clean_quotes: DataFrame) -> DataFrame:
    """The (symbol, minute) cells where quotes disagreed."""
    return clean_quotes.filter(F.col("n_quotes") > 1)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

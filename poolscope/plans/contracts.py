"""The decoded-contract registry: contracts per namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.config import POOL_NAMESPACE
from poolscope.functions.binary import hex_text


def namespace_contracts(contract_catalog: DataFrame, namespace: str = POOL_NAMESPACE) -> DataFrame:
    """Registry rows of one namespace, compared exactly (case and spaces count); repeats kept.

    Answers both "which contracts are decoded under this namespace" and "is
    this contract decoded" (an empty result means no).
    """
    return contract_catalog.filter(F.col("namespace") == F.lit(namespace)).select(
        "name",
        hex_text("address").alias("address"),
        "base",
        "dynamic",
        "updated_at",
        "created_at",
        "abi",
        hex_text("code").alias("code"),
    )


def contract_catalog_summary(contract_catalog: DataFrame) -> DataFrame:
    """Per exact namespace text: rows, distinct addresses, repeated addresses and dynamic rows.

    Two-level aggregation: first per (namespace, address), then per namespace.
    """
    per_address = contract_catalog.groupBy("namespace", "address").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("dynamic"), 1)).alias("n_dynamic")
    )
    return per_address.groupBy("namespace").agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("addresses"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated"),
        F.sum("n_dynamic").alias("dynamic"),
    )

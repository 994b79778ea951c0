"""Declared schemas and readers of the indexed chain tables.

Each table is read with its declared schema, so a drifting file fails loudly
instead of silently changing types, and Spark only reads the columns a job
uses (column pruning) and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from poolscope.session import apply_settings

_B, _S, _L, _I = T.BinaryType(), T.StringType(), T.LongType(), T.IntegerType()
_BOOL, _TS, _D = T.BooleanType(), T.TimestampType(), T.DoubleType()
_RAW = T.DecimalType(38, 0)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Calls of the pool factory's create function.
    "fund_creations": _schema(
        ("call_tx_hash", _B), ("output_0", _B), ("_fundName", _S), ("_fundSymbol", _S),
        ("_manager", _B), ("_managerName", _S), ("_privacy", _BOOL), ("_managerFeeNumerator", _L),
        ("_supportedAssets", _S), ("call_success", _BOOL), ("call_block_number", _L),
        ("call_block_time", _TS), ("contract_address", _B),
    ),
    # Transactions.
    "chain_txs": _schema(
        ("hash", _B), ("block_number", _L), ("block_time", _TS), ("index", _L), ("from", _B),
        ("to", _B), ("value", _RAW), ("gas_used", _L), ("gas_price", _L), ("success", _BOOL),
        ("ingested_at", _TS),
    ),
    # Every emitted event.
    "event_logs": _schema(
        ("tx_hash", _B), ("contract_address", _B), ("topic1", _B), ("topic2", _B), ("topic3", _B),
        ("topic4", _B), ("data", _B), ("block_number", _L), ("block_time", _TS), ("index", _L),
        ("tx_index", _L), ("ingested_at", _TS),
    ),
    # Decoded deposits and withdrawals of pools.
    "fund_flows": _schema(
        ("contract_address", _B), ("investor", _B), ("is_deposit", _BOOL), ("value", _RAW), ("shares", _RAW),
        ("evt_tx_hash", _B), ("evt_index", _L), ("evt_block_number", _L), ("evt_block_time", _TS),
    ),
    # Decoded-contract registry.
    "contract_catalog": _schema(
        ("namespace", _S), ("name", _S), ("address", _B), ("base", _BOOL), ("dynamic", _BOOL),
        ("factory", _S), ("updated_at", _TS), ("created_at", _TS), ("abi", _S), ("code", _B),
    ),
    # Listed assets.
    "token_assets": _schema(
        ("token_address", _B), ("symbol", _S), ("decimals", _I), ("asset_type", _I), ("added_at", _TS),
    ),
    # Minute USD quotes by symbol.
    "usd_quotes": _schema(
        ("minute", _TS), ("symbol", _S), ("contract_address", _B), ("decimals", _I), ("price", _D),
    ),
    # Pair-created events of the AMM factories.
    "dex_pairs": _schema(
        ("pair", _B), ("token0", _B), ("token1", _B), ("contract_address", _B), ("evt_tx_hash", _B),
        ("evt_index", _L), ("evt_block_number", _L), ("evt_block_time", _TS),
    ),
    # Calls of a pair's totalSupply.
    "supply_calls": _schema(
        ("contract_address", _B), ("output_0", _RAW), ("call_success", _BOOL), ("call_tx_hash", _B),
        ("call_block_number", _L), ("call_block_time", _TS), ("call_index", _L),
    ),
    # Sync events of the pairs.
    "reserve_syncs": _schema(
        ("contract_address", _B), ("reserve0", _RAW), ("reserve1", _RAW), ("evt_tx_hash", _B),
        ("evt_index", _L), ("evt_block_number", _L), ("evt_block_time", _TS),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Bytes of new files that one micro-batch reads, so a backfill is cut into several.
MAX_BATCH_BYTES = 1 << 40


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Typed batch scan of one chain table, after applying the settings that every job relies on."""
    apply_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def stream_table(spark: SparkSession, name: str, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed streaming scan of one chain table.

    ``location`` may hold the table as a single ``<name>.parquet`` file or as a
    folder ``<name>.parquet/`` of files that arrive over time; each new file is
    picked up once and progress is kept in the stream's checkpoint. A batch
    takes at most ``max_files_per_trigger`` files, or ``MAX_BATCH_BYTES`` of
    them, and the next one goes on from there. The settings that every job
    relies on are applied first.
    """
    apply_settings(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    path = table_path(location, name)
    if _is_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
    return reader.parquet(path)


def _is_file(path: str) -> bool:
    """Whether a local path is a single file; remote tables are folders."""
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


class Tables:
    """Lazily loaded chain tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = load_table(self.spark, name, self.location)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES

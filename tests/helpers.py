"""Helpers to build small chain tables in tests and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import inspect
import math

import duckdb

from poolscope.config import DEPOSIT_TOPIC, WITHDRAWAL_TOPIC
from poolscope.sources.tables import SCHEMAS, TABLE_NAMES

UTC = dt.timezone.utc

# The UTC time at which the snapshots end.
CLOSE = dt.datetime(2024, 7, 1)


def run_at_close(job, spark, location):
    """``job`` over a snapshot, as of its end if the job has a date."""
    dated = {"as_of": CLOSE} if "as_of" in inspect.signature(job).parameters else {}
    return job(spark, location, **dated)


def addr(tag: int, n: int) -> bytes:
    """A 20-byte test address: a tag byte, then ``n`` big-endian."""
    return bytes([tag]) + n.to_bytes(19, "big")


def word(n: int) -> bytes:
    return n.to_bytes(32, "big")


def ts(day: int, hour: int = 12, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of chain table ``name`` from partial rows (missing columns are NULL)."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def creation(pool: bytes | None, success: bool = True, manager: bytes = b"\x02" * 20, name: str = "Pool", assets: str | None = "[]", tx: bytes | None = None) -> dict:
    return {
        "call_tx_hash": tx or (pool or b"\x00") + b"tx",
        "output_0": pool,
        "_fundName": name,
        "_fundSymbol": "P",
        "_manager": manager,
        "_managerName": "M",
        "_privacy": False,
        "_managerFeeNumerator": 0,
        "_supportedAssets": assets,
        "call_success": success,
        "call_block_number": 1,
        "call_block_time": ts(1, 0),
        "contract_address": b"\x09" * 20,
    }


def value_log(pool: bytes, block: int, index: int, value_wei: int, deposit: bool = True, day: int = 1, data: bytes | None = None) -> dict:
    words = [word(i + 1) for i in range(10)]
    words[7 if deposit else 5] = word(value_wei)
    return {
        "tx_hash": b"\x07" * 32,
        "contract_address": pool,
        "topic1": DEPOSIT_TOPIC if deposit else WITHDRAWAL_TOPIC,
        "data": data if data is not None else b"".join(words),
        "block_number": block,
        "block_time": ts(day),
        "index": index,
        "tx_index": 0,
        "ingested_at": ts(day),
    }


def tx(sender: bytes, to: bytes | None, day: int, success: bool = True, n: int = 0, month: int = 1) -> dict:
    return {
        "hash": sender[:4] + (to or b"\x00")[:4] + bytes([day, month]) + n.to_bytes(4, "big"),
        "block_number": day * 100 + n,
        "block_time": ts(day, month=month),
        "index": n,
        "from": sender,
        "to": to,
        "value": decimal.Decimal(0),
        "gas_used": 1,
        "gas_price": 1,
        "success": success,
        "ingested_at": ts(day, month=month),
    }


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def records(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck_views(location: str):
    """A DuckDB connection (UTC) with every chain table of ``location`` as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con

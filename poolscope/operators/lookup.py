"""Broadcast of lookup tables whose size is measured, not assumed."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from poolscope.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS

# What a row and a value of fixed length take in a joined table, at most.
ROW_BYTES, VALUE_BYTES = 32, 24


def value_bytes(field: StructField) -> Column:
    """About how many bytes a value of the column takes."""
    column = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, AtomicType):
        column = F.to_json(F.struct(column))
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(VALUE_BYTES)
    return F.coalesce(F.octet_length(column), F.lit(0)) + VALUE_BYTES


def small_side(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``lookup`` marked for a broadcast join if it has at most ``max_rows`` rows and about ``max_bytes`` bytes.

    Both are measured first (a job over the lookup table alone). A table
    above a bound is returned unmarked, and Spark plans a shuffle join for
    it, splitting hot keys with adaptive skew handling; it never reaches
    the driver or every executor whole.
    """
    row = reduce(add, map(value_bytes, lookup.schema.fields), F.lit(ROW_BYTES).cast("long"))
    size = lookup.limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum(row).alias("bytes")).first()
    if size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes:
        return F.broadcast(lookup)
    return lookup

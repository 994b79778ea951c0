"""Binary columns: hex rendering and exact decoding of 256-bit payload words.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.config import VALUE_DECIMALS

WORD_BYTES = 32
_TWO_POW_64 = Decimal(2**64)
_ZERO_HALF = "0" * 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hex_text(c: Column | str) -> Column:
    """``0x`` plus lower-case hex of a binary column; NULL stays NULL."""
    return F.concat(F.lit("0x"), F.lower(F.hex(_col(c))))


def hex_bytes(text: str) -> bytes:
    """The bytes of ``0x``-prefixed (or bare) hex text, as the reports print addresses and ids."""
    return bytes.fromhex(text[2:] if text[:2].lower() == "0x" else text)


def among(c: Column | str, keys: list[bytes]) -> Column:
    """``c`` is one of ``keys``: a binary ``IN`` list that reaches the Parquet scan as a pushed filter."""
    return _col(c).isin(*[F.lit(k) for k in keys])


def address_tail(c: Column | str) -> Column:
    """The address held in the last 20 bytes of a 32-byte topic word."""
    return F.substring(_col(c), 13, 20)


def payload_word(data: Column | str, word: int) -> Column:
    """Zero-based 32-byte word ``word`` of an event payload; NULL if the payload is too short."""
    data = _col(data)
    start = word * WORD_BYTES
    return F.when(F.octet_length(data) >= start + WORD_BYTES, F.substring(data, start + 1, WORD_BYTES))


def _uint128_raw(hex64: Column) -> Column:
    """Unsigned value of the low 16 bytes of a 64-digit hex word as decimal(38,0).

    Each 8-byte half goes through ``conv`` (exact for 64 unsigned bits), and the
    halves are combined in decimal arithmetic, which raises on overflow past
    38 digits because ANSI mode is on.
    """
    high = F.conv(F.substring(hex64, 33, 16), 16, 10).cast("decimal(20,0)")
    low = F.conv(F.substring(hex64, 49, 16), 16, 10).cast("decimal(20,0)")
    return (high * F.lit(_TWO_POW_64) + low).cast("decimal(38,0)")


def scaled_raw(raw: Column | str, decimals: int = VALUE_DECIMALS) -> Column:
    """Exact ``raw / 10^decimals`` of a decimal(38,0) amount as decimal(38, decimals).

    Spark's decimal division would round to 6 places, so the decimal point is
    shifted in the number's text instead, which is exact.
    """
    raw = _col(raw)
    return F.concat(raw.cast("string"), F.lit(f"E-{decimals}")).cast(f"decimal(38,{decimals})")


def uint256_raw(word: Column | str) -> Column:
    """Unsigned big-endian 32-byte word as decimal(38,0), exactly.

    Amounts must be below 10^38 raw units (10^20 whole tokens at 18 decimals),
    the range of Spark's decimals; a larger word raises an error rather than
    being dropped from a sum. A NULL word gives NULL.
    """
    hex64 = F.hex(_col(word))
    in_range = F.substring(hex64, 1, 32) == F.lit(_ZERO_HALF)
    return F.when(in_range | hex64.isNull(), _uint128_raw(hex64)).otherwise(
        F.raise_error(F.lit("payload amount exceeds 10^38 raw units")).cast("decimal(38,0)")
    )


def uint256_scaled(word: Column | str, decimals: int = VALUE_DECIMALS) -> Column:
    """Unsigned big-endian 32-byte word divided by ``10^decimals``, exactly (see ``uint256_raw``)."""
    return scaled_raw(uint256_raw(word), decimals)

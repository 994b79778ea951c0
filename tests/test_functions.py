"""Column functions: hex text, payload words, exact 256-bit decoding and JSON handling."""

from __future__ import annotations

import decimal

import pytest

from hypothesis import given, settings
from hypothesis import strategies as st

from poolscope.functions.binary import address_tail, hex_bytes, hex_text, payload_word, scaled_raw, uint256_scaled
from poolscope.functions.jsontext import asset_elements, canonical_json

_WIDE = decimal.Context(prec=80)


def _scaled(v: int) -> decimal.Decimal:
    return decimal.Decimal(v).scaleb(-18, context=_WIDE)


def test_hex_text_lower_case_and_null(spark):
    df = spark.createDataFrame([(bytes.fromhex("00ABff"),), (None,)], "b binary")
    assert [r[0] for r in df.select(hex_text("b")).collect()] == ["0x00abff", None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**38 - 1), min_size=1, max_size=20))
def test_uint256_matches_python_int(spark, values):
    df = spark.createDataFrame([(v.to_bytes(32, "big"),) for v in values], "w binary")
    got = [r[0] for r in df.select(uint256_scaled("w")).collect()]
    assert got == [_scaled(v) for v in values]


def test_uint256_edges(spark):
    values = [0, 1, 2**64 - 1, 2**64, 2**126 + 2**64 - 1, 10**38 - 1]
    df = spark.createDataFrame([(v.to_bytes(32, "big"),) for v in values] + [(None,)], "w binary")
    got = [r[0] for r in df.select(uint256_scaled("w")).collect()]
    assert got[:-1] == [_scaled(v) for v in values]
    assert got[-1] is None


def test_uint256_out_of_range_raises(spark):
    for value in (10**38, 1 << 200):
        df = spark.createDataFrame([(value.to_bytes(32, "big"),)], "w binary")
        with pytest.raises(Exception, match="OUT_OF_RANGE|10\\^38|OVERFLOW"):
            df.select(uint256_scaled("w")).collect()


def test_payload_word_short_payload_is_null(spark):
    data = b"".join(i.to_bytes(32, "big") for i in range(8))
    df = spark.createDataFrame([(data,), (data[:-1],)], "d binary")
    got = [r[0] for r in df.select(payload_word("d", 7)).collect()]
    assert got == [(7).to_bytes(32, "big"), None]


def test_address_tail(spark):
    df = spark.createDataFrame([(bytes(12) + bytes(range(20)),)], "t binary")
    assert df.select(address_tail("t")).first()[0] == bytes(range(20))


def test_scaled_raw_keeps_all_places(spark):
    df = spark.createDataFrame([(decimal.Decimal("123456789012345678901234567"),), (None,)], "r decimal(38,0)")
    got = [r[0] for r in df.select(scaled_raw("r")).collect()]
    assert got == [decimal.Decimal("123456789.012345678901234567"), None]


def test_canonical_json_compares_by_value(spark):
    texts = ['{"b":1, "a":[1,2]}', '{"a":[1,2],"b":1}', '[{"asset":"x"', None, '[ ]']
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [r[0] for r in df.select(canonical_json("j")).collect()]
    assert got == ['{"a":[1,2],"b":1}', '{"a":[1,2],"b":1}', '[{"asset":"x"', None, "[]"]


def test_asset_elements(spark):
    texts = ['[{"asset":"0xAb","isDeposit":true},{"isDeposit":false}]', '{"asset":"x"}', "[]", "not json", None]
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    got = [r[0] for r in df.select(asset_elements("j")).collect()]
    assert got == [["0xAb", None], None, [], None, None]


def test_hex_bytes_reads_report_text():
    assert hex_bytes("0xAB01") == b"\xab\x01"
    assert hex_bytes("0Xab01") == b"\xab\x01"
    assert hex_bytes("ab01") == b"\xab\x01"
    assert hex_bytes("0x") == b""
    with pytest.raises(ValueError):
        hex_bytes("0xabc")

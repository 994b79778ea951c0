"""Column expressions shared by the jobs: hex text, payload words, JSON and days."""

from poolscope.functions.binary import (
    address_tail,
    hex_text,
    payload_word,
    scaled_raw,
    uint256_raw,
    uint256_scaled,
)
from poolscope.functions.jsontext import asset_elements, canonical_json, json_array
from poolscope.functions.timecols import as_of_minute, month_start, utc_day

__all__ = [
    "address_tail",
    "hex_text",
    "payload_word",
    "scaled_raw",
    "uint256_raw",
    "uint256_scaled",
    "asset_elements",
    "canonical_json",
    "json_array",
    "as_of_minute",
    "month_start",
    "utc_day",
]

"""Constants of the pool protocol and the default report parameters."""

from __future__ import annotations

import datetime as dt

# First day of the pool protocol's history; calendars start here by default.
START_DATE = dt.date(2021, 7, 28)

# Event signatures (topic1) of the pool contracts, and the zero-based 32-byte
# word of the event data that carries the pool's fund value.
DEPOSIT_TOPIC = bytes.fromhex("97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944")
DEPOSIT_VALUE_WORD = 7
WITHDRAWAL_TOPIC = bytes.fromhex("fad3d7f9ed107ffa7fc8ce8baa521effc3650ec48a4d1dd36bdb9c4b91db1295")
WITHDRAWAL_VALUE_WORD = 5

# Fund values and LP-token supplies are fixed-point numbers with 18 decimals.
VALUE_DECIMALS = 18

# The LP farm contract and the signature of its "pool added" event: topic2 is
# the farm id, the last 20 bytes of topic3 are the LP token.
FARM_ADDRESS = bytes.fromhex("0769fd68dfb93167989c6f7254cd0d766fb2841f")
FARM_TOPIC = bytes.fromhex("81ee0f8c5c46e2cb41984886f77a84181724abb86c32a5f6de539b07509d45e5")

# Quotes are taken this many minutes before the as-of minute.
PRICE_LAG_MINUTES = 15

# Stable coins priced at 1 USD when they have no quote.
PEGGED_SYMBOLS = {"USDT": 1.0, "DAI": 1.0}

# Pair reserves count as fresh within this many blocks of the chain head.
LOOKBACK_BLOCKS = 10_000

# Namespace under which the pool contracts are decoded in the contract registry.
POOL_NAMESPACE = "fundvault_v2"

# Cohort windows of the new-investor report, in days before the as-of day.
ONE_DAY_OFFSET = 2
WEEK_DAYS = 7
MONTH_DAYS = 30

# Probabilities of the fund-value quantile report.
QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)

# Lookup tables (asset list, price book) are broadcast to joins only up to
# this many rows and bytes; larger ones are shuffle-joined.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20

# Relative standard error of the approximate distinct counts.
APPROX_RSD = 0.01

# Symbol under which the chain's native coin is quoted.
NATIVE_SYMBOL = "WMATIC"

# Pools are similar from this share of common investors on.
MIN_SIMILARITY = 0.1

# Lengths in days of the ranges for which distinct investors are counted.
RANGE_DAYS = (1, 7, 30, 365)

# An alert is raised when a pool has lost this share of its value within a day.
ALERT_DROP = 0.2

# Share of each swap that an AMM pair keeps.
SWAP_FEE = 0.003

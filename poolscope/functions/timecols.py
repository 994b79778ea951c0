"""Date and time columns in UTC (the session time zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def month_start(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(_col(c), "month")


def as_of_minute(as_of: dt.datetime, lag_minutes: int) -> dt.datetime:
    """``as_of`` truncated to the minute, minus ``lag_minutes``."""
    return as_of.replace(second=0, microsecond=0) - dt.timedelta(minutes=lag_minutes)

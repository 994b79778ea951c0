"""Reusable DataFrame operators: pool sets, event selection, top-1 per key, calendars and lookups."""

from poolscope.operators.calendar import day_calendar, forward_fill_daily, timestamp_lit
from poolscope.operators.events import latest_per_key, select_events
from poolscope.operators.lookup import small_side
from poolscope.operators.pools import pool_managers, pool_transactions, successful_pools, value_events

__all__ = [
    "day_calendar",
    "forward_fill_daily",
    "timestamp_lit",
    "latest_per_key",
    "select_events",
    "small_side",
    "pool_managers",
    "pool_transactions",
    "successful_pools",
    "value_events",
]

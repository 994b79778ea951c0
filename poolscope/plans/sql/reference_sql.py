"""Access to the reference SQL files beside this module.

Each ``<report>.sql`` computes the named report in DuckDB over the chain
tables registered as views under their own names, by methods independent of
the Spark jobs (range joins instead of step-function sums, hex arithmetic
instead of split ``conv``). The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Jobs whose result is by design another's: the table the TVL upsert
# maintains equals the batch daily TVL over the same events, and the batch
# flow counts equal the final table of the flow stream.
_SAME_RESULT = {"tvl_daily_upsert": "tvl_daily", "pool_flows_daily": "stream_pool_flows_daily"}


def has_sql(name: str) -> bool:
    return (_HERE / f"{_SAME_RESULT.get(name, name)}.sql").is_file()


def load(name: str) -> str:
    return (_HERE / f"{_SAME_RESULT.get(name, name)}.sql").read_text()


def names() -> list[str]:
    return sorted([p.stem for p in _HERE.glob("*.sql")] + list(_SAME_RESULT))

"""poolscope: Spark jobs for investment-pool analytics over indexed EVM chain tables.

The package turns raw, decoded chain tables (pool-factory calls, transactions,
event logs, AMM pair events, minute USD quotes, the decoded-contract registry)
into the reports a pool dashboard needs: pool and manager catalogs, investor
counts and cohorts, current and daily total value locked (TVL), farm-id lookups
and fair prices of liquidity-provider (LP) tokens.

Every job is a lazy function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst plans it and Spark distributes it.
"""

__all__ = ["config", "session", "sources", "functions", "operators", "plans", "streaming", "reports"]

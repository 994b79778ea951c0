WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT DISTINCT hash, "from" AS account, "to" AS fund_address
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
per_account AS (
    SELECT fund_address, account, count(*) AS n FROM ptx GROUP BY fund_address, account
),
ranked AS (
    SELECT fund_address, n,
           row_number() OVER (PARTITION BY fund_address ORDER BY n DESC, account) AS rk,
           count(*) OVER (PARTITION BY fund_address) AS investors,
           sum(n) OVER (PARTITION BY fund_address) AS transactions
    FROM per_account
),
top AS (
    SELECT fund_address, investors, transactions,
           CAST(ceil(investors / 100.0) AS BIGINT) AS top_investors,
           CAST(sum(n) FILTER (WHERE rk <= ceil(investors / 100.0)) AS BIGINT) AS top_transactions
    FROM ranked
    GROUP BY fund_address, investors, transactions
)
SELECT '0x' || lower(hex(fund_address)) AS fund_address, investors, CAST(transactions AS BIGINT) AS transactions,
       top_investors, top_transactions, top_transactions / transactions AS top_share
FROM top

WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT "from" AS account, "to" AS fund_address, block_number, "index", block_time
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
first_pool AS (
    SELECT account, fund_address FROM ptx
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY block_number, "index", fund_address) = 1
),
first_time AS (
    SELECT account, min(block_time) AS first_time FROM ptx GROUP BY account
)
SELECT '0x' || lower(hex(t.account)) AS account, t.first_time,
       CAST(timezone('UTC', t.first_time) AS DATE) AS first_day,
       '0x' || lower(hex(p.fund_address)) AS first_pool
FROM first_time t JOIN first_pool p ON p.account = t.account

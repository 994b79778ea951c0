WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT "from" AS account, "to" AS fund_address, CAST(timezone('UTC', block_time) AS DATE) AS day
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
firsts AS (
    SELECT fund_address, account, min(day) AS day FROM ptx GROUP BY fund_address, account
)
SELECT '0x' || lower(hex(fund_address)) AS fund_address, day, count(*) AS new_investors
FROM firsts GROUP BY fund_address, day

WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT hash, "from" AS account, "to" AS fund_address, block_number, "index", block_time,
           CAST(timezone('UTC', block_time) AS DATE) AS day
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
)
SELECT day, count(DISTINCT account) AS active_investors FROM ptx GROUP BY day

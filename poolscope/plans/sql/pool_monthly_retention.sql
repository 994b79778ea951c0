WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
active AS (
    SELECT DISTINCT "to" AS fund_address, "from" AS account,
           CAST(date_trunc('month', CAST(timezone('UTC', block_time) AS DATE)) AS DATE) AS month
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
firsts AS (
    SELECT fund_address, account, min(month) AS first_month FROM active GROUP BY fund_address, account
)
SELECT '0x' || lower(hex(a.fund_address)) AS fund_address, a.month,
       count(*) AS active,
       count(*) FILTER (WHERE a.month = f.first_month) AS new,
       count(prev.account) AS retained
FROM active a
JOIN firsts f ON f.fund_address = a.fund_address AND f.account = a.account
LEFT JOIN active prev
       ON prev.fund_address = a.fund_address AND prev.account = a.account
      AND prev.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
GROUP BY a.fund_address, a.month

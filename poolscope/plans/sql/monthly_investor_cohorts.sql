WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT hash, "from" AS account, "to" AS fund_address, block_number, "index", block_time,
           CAST(timezone('UTC', block_time) AS DATE) AS day
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
act AS (SELECT DISTINCT account, date_trunc('month', day)::DATE AS active_month FROM ptx),
coh AS (SELECT account, min(active_month) AS cohort FROM act GROUP BY account)
SELECT coh.cohort, act.active_month, count(*) AS investors FROM act JOIN coh USING (account) GROUP BY 1, 2

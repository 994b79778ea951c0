WITH params AS (
    SELECT CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of,
           CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS DATE) AS t,
           DATE '2021-07-28' AS start_date
    FROM event_logs
),
pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
ptx AS (
    SELECT hash, "from" AS account, "to" AS fund_address, block_number, "index", block_time,
           CAST(timezone('UTC', block_time) AS DATE) AS day
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
),
cal AS (
    SELECT CAST(d AS DATE) AS day FROM params, range(params.start_date, params.t + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
),
first AS (
    SELECT account, min(day) AS first_day FROM ptx, params
    WHERE day BETWEEN params.start_date AND params.t GROUP BY account
),
idle AS (
    SELECT min(c.day) AS first_day FROM cal c WHERE c.day NOT IN (
        SELECT day FROM ptx, params WHERE day BETWEEN params.start_date AND params.t)
),
groups AS (
    SELECT account, first_day FROM first
    UNION ALL
    SELECT NULL AS account, first_day FROM idle WHERE first_day IS NOT NULL
)
SELECT count(DISTINCT account) FILTER (WHERE first_day = params.t - 2) AS total_investors_1d,
       count(DISTINCT account) FILTER (WHERE first_day > params.t - 7) AS total_investors_7d,
       count(DISTINCT account) FILTER (WHERE first_day > params.t - 30) AS total_investors_30d
FROM groups, params
GROUP BY params.t
HAVING bool_or(first_day = params.t - 2)

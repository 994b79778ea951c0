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
)
SELECT DISTINCT c.day, '0x' || lower(hex(p.account)) AS account
FROM cal c LEFT JOIN ptx p ON p.day = c.day

WITH params AS (
    SELECT CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of,
           CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS DATE) AS t,
           DATE '2021-07-28' AS start_date
    FROM event_logs
)
SELECT DISTINCT q.symbol, q.minute, q.price FROM usd_quotes q, params
WHERE timezone('UTC', q.minute) = params.as_of - INTERVAL 15 MINUTE

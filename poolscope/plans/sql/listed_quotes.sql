WITH params AS (
    SELECT CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of,
           CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS DATE) AS t,
           DATE '2021-07-28' AS start_date
    FROM event_logs
),
pm AS (SELECT as_of - INTERVAL 15 MINUTE AS minute FROM params),
listed AS (SELECT DISTINCT symbol FROM token_assets WHERE symbol IS NOT NULL),
lq AS (
    SELECT DISTINCT q.symbol, q.price FROM usd_quotes q, pm
    WHERE timezone('UTC', q.minute) = pm.minute AND q.symbol IN (SELECT symbol FROM listed)
),
book AS (
    SELECT l.symbol, coalesce(b.quote, CASE WHEN l.symbol IN ('USDT', 'DAI') THEN 1.0 END) AS exchange_rate_usd,
           b.quote IS NOT NULL AS quoted
    FROM listed l LEFT JOIN (SELECT symbol, min(price) AS quote FROM lq GROUP BY symbol) b ON b.symbol = l.symbol
)
SELECT symbol, price FROM lq

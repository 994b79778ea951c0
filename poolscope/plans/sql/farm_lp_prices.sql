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
),
pairs AS (SELECT DISTINCT pair, token0, token1 FROM dex_pairs),
assets AS (SELECT DISTINCT token_address, symbol, decimals FROM token_assets),
pt AS (
    SELECT p.pair, p.token0, p.token1, a0.symbol AS symbol0, a0.decimals AS decimals0,
           a1.symbol AS symbol1, a1.decimals AS decimals1
    FROM pairs p LEFT JOIN assets a0 ON a0.token_address = p.token0 LEFT JOIN assets a1 ON a1.token_address = p.token1
),
supply AS (
    SELECT contract_address AS pair, CAST(output_0 AS DECIMAL(38, 0)) * 0.000000000000000001::DECIMAL(38, 18) AS supply
    FROM supply_calls
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY call_block_number DESC, call_index DESC) = 1
),
head AS (SELECT max(block_number) AS h FROM event_logs),
recent AS (SELECT s.* FROM reserve_syncs s, head WHERE s.evt_block_number > head.h - 10000),
reserves AS (
    SELECT contract_address AS pair, reserve0, reserve1, evt_block_number FROM recent
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY evt_block_number DESC, evt_index DESC) = 1
),
state AS (
    SELECT pt.pair, pt.symbol0, pt.decimals0, pt.symbol1, pt.decimals1,
           b0.exchange_rate_usd AS price0, b1.exchange_rate_usd AS price1,
           r.pair IS NOT NULL AS has_reserves,
           CAST(r.reserve0 AS DOUBLE) / power(10.0, pt.decimals0) AS r0,
           CAST(r.reserve1 AS DOUBLE) / power(10.0, pt.decimals1) AS r1,
           CAST(s.supply AS DOUBLE) AS supply
    FROM pt
    LEFT JOIN book b0 ON b0.symbol = pt.symbol0
    LEFT JOIN book b1 ON b1.symbol = pt.symbol1
    LEFT JOIN reserves r ON r.pair = pt.pair
    LEFT JOIN supply s ON s.pair = pt.pair
),
priced AS (
    SELECT *, CASE WHEN supply <> 0 AND r0 * r1 >= 0 AND price0 * price1 >= 0
                   THEN 2 * sqrt(r0 * r1) * sqrt(price0 * price1) / supply END AS lp_token_price
    FROM state
),
regs AS (SELECT * FROM event_logs WHERE lower(hex(topic1)) = '81ee0f8c5c46e2cb41984886f77a84181724abb86c32a5f6de539b07509d45e5'),
farm AS (SELECT DISTINCT block_number, "index", block_time, topic2, topic3 FROM regs WHERE lower(hex(contract_address)) = '0769fd68dfb93167989c6f7254cd0d766fb2841f'),
lookup AS (
    SELECT ids.pool_id, f.lp_token
    FROM (SELECT DISTINCT topic2 AS pool_id FROM regs) ids
    LEFT JOIN (
        SELECT topic2, substr(hex(topic3), 25, 40) AS lp_token FROM farm
        QUALIFY row_number() OVER (PARTITION BY topic2 ORDER BY block_number DESC, "index" DESC) = 1
    ) f ON f.topic2 IS NOT DISTINCT FROM ids.pool_id
)
SELECT '0x' || lower(hex(l.pool_id)) AS pool_id, '0x' || lower(l.lp_token) AS lp_token_address, p.lp_token_price
FROM lookup l LEFT JOIN priced p ON lower(hex(p.pair)) = lower(l.lp_token)

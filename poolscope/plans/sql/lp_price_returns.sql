WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2021-07-28', DATE '2024-07-02', INTERVAL 1 DAY) r(d)),
s AS (
    SELECT contract_address AS pair, CAST(timezone('UTC', evt_block_time) AS DATE) AS reserves_date, reserve0, reserve1 FROM reserve_syncs
    QUALIFY row_number() OVER (PARTITION BY pair, reserves_date ORDER BY evt_block_number DESC, evt_index DESC) = 1
),
c AS (
    SELECT contract_address AS pair, CAST(timezone('UTC', call_block_time) AS DATE) AS supply_date, output_0 FROM supply_calls
    QUALIFY row_number() OVER (PARTITION BY pair, supply_date ORDER BY call_block_number DESC, call_index DESC, output_0 DESC NULLS LAST) = 1
),
q AS (
    SELECT symbol, CAST(timezone('UTC', minute) AS DATE) AS date, price FROM usd_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY minute DESC, price) = 1
),
a AS (SELECT DISTINCT ON (token_address) token_address, symbol, decimals FROM token_assets),
state AS (
    SELECT p.pair, d.date, s.reserves_date, s.reserve0 / pow(10.0, a0.decimals) AS r0, s.reserve1 / pow(10.0, a1.decimals) AS r1,
           c.output_0::DOUBLE / 1e18 AS supply,
           coalesce(q0.price, CASE WHEN a0.symbol IN ('USDT', 'DAI') THEN 1 END) AS p0,
           coalesce(q1.price, CASE WHEN a1.symbol IN ('USDT', 'DAI') THEN 1 END) AS p1
    FROM (SELECT DISTINCT ON (pair) pair, token0, token1 FROM dex_pairs) p CROSS JOIN days d
    ASOF JOIN s ON s.pair = p.pair AND s.reserves_date <= d.date
    ASOF LEFT JOIN c ON c.pair = p.pair AND c.supply_date <= d.date
    LEFT JOIN a a0 ON a0.token_address = p.token0 LEFT JOIN a a1 ON a1.token_address = p.token1
    LEFT JOIN q q0 ON q0.symbol = a0.symbol AND q0.date = d.date LEFT JOIN q q1 ON q1.symbol = a1.symbol AND q1.date = d.date
),
history AS (
    SELECT '0x' || lower(hex(pair)) AS pair, date, reserves_date,
           CASE WHEN supply <> 0 AND r0 * r1 >= 0 AND p0 * p1 >= 0 THEN 2 * sqrt(r0 * r1) * sqrt(p0 * p1) / supply END AS price
    FROM state
),
priced AS (SELECT pair, date, price FROM history WHERE price > 0 AND isfinite(price))
SELECT pair, date, price, lag(date) OVER w AS previous_date, price / lag(price) OVER w - 1 AS change
FROM priced WINDOW w AS (PARTITION BY pair ORDER BY date)
QUALIFY previous_date IS NOT NULL

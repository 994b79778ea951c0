WITH pairs AS (SELECT DISTINCT pair, token0, token1 FROM dex_pairs),
assets AS (SELECT DISTINCT token_address, symbol, decimals FROM token_assets),
pt AS (
    SELECT p.pair, p.token0, p.token1, a0.symbol AS symbol0, a0.decimals AS decimals0,
           a1.symbol AS symbol1, a1.decimals AS decimals1
    FROM pairs p LEFT JOIN assets a0 ON a0.token_address = p.token0 LEFT JOIN assets a1 ON a1.token_address = p.token1
),
head AS (SELECT max(block_number) AS h FROM event_logs),
recent AS (SELECT s.* FROM reserve_syncs s, head WHERE s.evt_block_number > head.h - 10000),
reserves AS (
    SELECT contract_address AS pair, reserve0, reserve1, evt_block_number FROM recent
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY evt_block_number DESC, evt_index DESC) = 1
)
SELECT '0x' || lower(hex(pt.pair)) AS pair,
       CAST(r.reserve0 AS DOUBLE) / power(10.0, pt.decimals0) AS r0, CAST(r.reserve1 AS DOUBLE) / power(10.0, pt.decimals1) AS r1
FROM pt JOIN reserves r ON r.pair = pt.pair

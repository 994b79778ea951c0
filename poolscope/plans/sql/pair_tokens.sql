WITH pairs AS (SELECT DISTINCT pair, token0, token1 FROM dex_pairs),
assets AS (SELECT DISTINCT token_address, symbol, decimals FROM token_assets),
pt AS (
    SELECT p.pair, p.token0, p.token1, a0.symbol AS symbol0, a0.decimals AS decimals0,
           a1.symbol AS symbol1, a1.decimals AS decimals1
    FROM pairs p LEFT JOIN assets a0 ON a0.token_address = p.token0 LEFT JOIN assets a1 ON a1.token_address = p.token1
)
SELECT '0x' || lower(hex(pair)) AS pair, '0x' || lower(hex(token0)) AS token0, '0x' || lower(hex(token1)) AS token1, symbol0, decimals0, symbol1, decimals1 FROM pt

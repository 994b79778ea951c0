-- Loops of two or three swaps (fee 0.3%), each through the pair with the best price, that return more than was put in.
WITH RECURSIVE reserves AS (
    SELECT contract_address AS pair, reserve0::DOUBLE AS r0, reserve1::DOUBLE AS r1 FROM reserve_syncs
    WHERE evt_block_number > (SELECT max(block_number) FROM event_logs) - 10000
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY evt_block_number DESC, evt_index DESC) = 1
), pairs AS (
    SELECT DISTINCT pair, token0, token1, r0, r1 FROM dex_pairs JOIN reserves USING (pair) WHERE r0 > 0 AND r1 > 0 AND token0 != token1
), swaps AS (
    SELECT * FROM (SELECT pair, token0 AS x, token1 AS y, r0 AS rx, r1 AS ry FROM pairs UNION ALL SELECT pair, token1, token0, r1, r0 FROM pairs)
    QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY rx / ry, pair) = 1
), walks AS (
    SELECT [x] AS tokens, [pair] AS pairs, x AS first, y AS last, 0.997 * ry AS a, rx AS b, 0.997::DOUBLE AS c FROM swaps
    UNION ALL
    SELECT list_append(tokens, x), list_append(pairs, pair), first, y, a * 0.997 * ry, b * rx, rx * c + 0.997 * a
    FROM walks JOIN swaps ON x = last
    WHERE len(tokens) < 3 AND x > first AND NOT list_contains(tokens, x)
), decimals AS (
    SELECT token_address, min(decimals) AS decimals FROM token_assets GROUP BY 1
)
SELECT list_transform(tokens, lambda t: '0x' || lower(hex(t))) AS tokens, list_transform(pairs, lambda p: '0x' || lower(hex(p))) AS pairs,
    a / b - 1 AS marginal_gain, sqrt(b) * (sqrt(a) - sqrt(b)) / c / power(10.0, decimals) AS best_input,
    power(sqrt(a) - sqrt(b), 2) / c / power(10.0, decimals) AS profit
FROM walks LEFT JOIN decimals ON token_address = first WHERE last = first AND a > b

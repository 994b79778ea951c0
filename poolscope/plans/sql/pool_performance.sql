WITH p AS (
    SELECT DISTINCT contract_address, evt_block_number AS b, evt_index AS i, timezone('UTC', evt_block_time) AS t,
           value::DOUBLE / shares::DOUBLE AS price
    FROM fund_flows WHERE value > 0 AND shares > 0 AND timezone('UTC', evt_block_time) <= TIMESTAMP '2024-07-01'
),
latest AS (
    SELECT days, contract_address, price FROM p JOIN (VALUES (0), (7), (30), (365)) d(days) ON t <= TIMESTAMP '2024-07-01' - days * INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY days, contract_address ORDER BY b DESC, i DESC) = 1
),
first AS (SELECT contract_address, price FROM p QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY b, i) = 1)
SELECT '0x' || lower(hex(n.contract_address)) AS fund_address, n.price AS share_price, n.price / w.price AS growth_7d,
       n.price / m.price AS growth_30d, n.price / y.price AS growth_365d, n.price / first.price AS growth_all
FROM latest n JOIN first USING (contract_address)
LEFT JOIN latest w ON w.contract_address = n.contract_address AND w.days = 7
LEFT JOIN latest m ON m.contract_address = n.contract_address AND m.days = 30
LEFT JOIN latest y ON y.contract_address = n.contract_address AND y.days = 365
WHERE n.days = 0

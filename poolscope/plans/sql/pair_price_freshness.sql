WITH head AS (SELECT max(block_number) AS b FROM event_logs),
pairs AS (SELECT DISTINCT pair FROM dex_pairs),
syncs AS (SELECT contract_address AS pair, max(evt_block_number) AS sync_block FROM reserve_syncs GROUP BY 1),
supplies AS (SELECT contract_address AS pair, max(call_block_number) AS supply_block FROM supply_calls GROUP BY 1)
SELECT '0x' || lower(hex(p.pair)) AS pair, h.b AS head_block, s.sync_block, h.b - s.sync_block AS sync_age_blocks,
       s.sync_block > h.b - 10000 AS reserves_fresh, c.supply_block, h.b - c.supply_block AS supply_age_blocks
FROM pairs p CROSS JOIN head h
LEFT JOIN syncs s ON s.pair = p.pair
LEFT JOIN supplies c ON c.pair = p.pair

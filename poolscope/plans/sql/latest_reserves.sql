WITH head AS (SELECT max(block_number) AS h FROM event_logs),
recent AS (SELECT s.* FROM reserve_syncs s, head WHERE s.evt_block_number > head.h - 10000),
reserves AS (
    SELECT contract_address AS pair, reserve0, reserve1, evt_block_number FROM recent
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY evt_block_number DESC, evt_index DESC) = 1
)
SELECT '0x' || lower(hex(pair)) AS pair, reserve0, reserve1, evt_block_number FROM reserves

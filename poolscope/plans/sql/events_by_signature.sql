WITH regs AS (SELECT * FROM event_logs WHERE lower(hex(topic1)) = '81ee0f8c5c46e2cb41984886f77a84181724abb86c32a5f6de539b07509d45e5'),
farm AS (SELECT DISTINCT block_number, "index", block_time, topic2, topic3 FROM regs WHERE lower(hex(contract_address)) = '0769fd68dfb93167989c6f7254cd0d766fb2841f'),
lookup AS (
    SELECT ids.pool_id, f.lp_token
    FROM (SELECT DISTINCT topic2 AS pool_id FROM regs) ids
    LEFT JOIN (
        SELECT topic2, substr(hex(topic3), 25, 40) AS lp_token FROM farm
        QUALIFY row_number() OVER (PARTITION BY topic2 ORDER BY block_number DESC, "index" DESC) = 1
    ) f ON f.topic2 IS NOT DISTINCT FROM ids.pool_id
)
SELECT block_number, "index", block_time, '0x' || lower(hex(topic2)) AS topic2, '0x' || lower(hex(topic3)) AS topic3 FROM farm

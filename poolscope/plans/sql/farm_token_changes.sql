WITH farm AS (
    SELECT DISTINCT block_number, "index", block_time, topic2, topic3
    FROM event_logs
    WHERE lower(hex(topic1)) = '81ee0f8c5c46e2cb41984886f77a84181724abb86c32a5f6de539b07509d45e5'
      AND lower(hex(contract_address)) = '0769fd68dfb93167989c6f7254cd0d766fb2841f'
),
regs AS (
    SELECT topic2, block_number, "index", block_time,
           lower(substr(hex(topic3), 25, 40)) AS token,
           lag(lower(substr(hex(topic3), 25, 40)))
               OVER (PARTITION BY topic2 ORDER BY block_number, "index") AS previous,
           row_number() OVER (PARTITION BY topic2 ORDER BY block_number, "index") AS n
    FROM farm
)
SELECT '0x' || lower(hex(topic2)) AS pool_id, block_number, "index", block_time,
       '0x' || previous AS previous_lp_token, '0x' || token AS lp_token_address
FROM regs
WHERE n > 1 AND previous IS DISTINCT FROM token

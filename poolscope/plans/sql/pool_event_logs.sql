WITH names AS (SELECT output_0 AS pool, min(_fundName) AS fund_name FROM fund_creations
          WHERE call_success AND output_0 IS NOT NULL GROUP BY output_0)
SELECT DISTINCT '0x' || lower(hex(l.contract_address)) AS fund_address, '0x' || lower(hex(l.topic1)) AS topic1, l.block_number, l."index",
       l.block_time, n.fund_name
FROM event_logs l JOIN names n ON n.pool = l.contract_address

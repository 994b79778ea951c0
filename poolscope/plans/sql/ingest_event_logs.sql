SELECT DISTINCT block_number, "index", CAST(timezone('UTC', block_time) AS DATE) AS day, block_time,
       '0x' || lower(hex(contract_address)) AS contract_address,
       '0x' || lower(hex(topic1)) AS topic1,
       '0x' || lower(hex(topic2)) AS topic2,
       '0x' || lower(hex(topic3)) AS topic3,
       '0x' || lower(hex(topic4)) AS topic4,
       data,
       '0x' || lower(hex(tx_hash)) AS tx_hash,
       tx_index
FROM event_logs

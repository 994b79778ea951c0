SELECT DISTINCT '0x' || lower(hex(hash)) AS hash,
       '0x' || lower(hex("from")) AS "from",
       '0x' || lower(hex("to")) AS "to",
       block_number, "index", block_time, CAST(timezone('UTC', block_time) AS DATE) AS day,
       value, gas_used, gas_price, success
FROM chain_txs

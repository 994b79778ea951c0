WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
created AS (
    SELECT output_0 AS fund_address, min("_fundName") AS fund_name, min("_fundSymbol") AS fund_symbol,
           min("_manager") AS manager, min(call_block_time) AS created_at
    FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
    GROUP BY output_0
),
ve AS (
    SELECT DISTINCT contract_address AS fund_address, block_number, "index", block_time,
           CAST(timezone('UTC', block_time) AS DATE) AS day,
           CASE WHEN lower(hex(topic1)) = '97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944' THEN 'deposit' ELSE 'withdrawal' END AS kind,
           CASE WHEN lower(hex(topic1)) = '97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944' THEN 7 ELSE 5 END AS w,
           data
    FROM event_logs
    WHERE lower(hex(topic1)) IN ('97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944', 'fad3d7f9ed107ffa7fc8ce8baa521effc3650ec48a4d1dd36bdb9c4b91db1295')
      AND contract_address IN (SELECT fund_address FROM pools)
),
dv AS (
    SELECT fund_address, block_number, "index", block_time, day, kind,
           CASE WHEN octet_length(data) >= 32 * (w + 1)
                THEN CAST(('0x' || substr(hex(data), 64 * w + 33, 32))::UHUGEINT AS DECIMAL(38, 0))
                     * 0.000000000000000001::DECIMAL(38, 18)
           END AS fund_value
    FROM ve
),
activity AS (
    SELECT "to" AS fund_address, count(DISTINCT "from") AS investors, count(DISTINCT hash) AS transactions,
           max(block_time) AS last_transaction_at
    FROM chain_txs
    WHERE success AND "to" IN (SELECT fund_address FROM pools)
    GROUP BY "to"
),
latest AS (
    SELECT fund_address, fund_value, block_time AS valued_at FROM dv
    QUALIFY row_number() OVER (PARTITION BY fund_address ORDER BY block_number DESC, "index" DESC) = 1
)
SELECT '0x' || lower(hex(c.fund_address)) AS fund_address, c.fund_name, c.fund_symbol,
       '0x' || lower(hex(c.manager)) AS manager, c.created_at,
       coalesce(a.investors, 0) AS investors, coalesce(a.transactions, 0) AS transactions,
       a.last_transaction_at, l.fund_value, l.valued_at
FROM created c
LEFT JOIN activity a ON a.fund_address = c.fund_address
LEFT JOIN latest l ON l.fund_address = c.fund_address

WITH params AS (
    SELECT CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of
    FROM event_logs
),
pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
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
last_tx AS (
    SELECT "to" AS fund_address, max(block_time) AS last_transaction_at
    FROM chain_txs, params
    WHERE success AND "to" IN (SELECT fund_address FROM pools) AND timezone('UTC', block_time) < params.as_of
    GROUP BY "to"
),
latest AS (
    SELECT fund_address, fund_value FROM dv, params
    WHERE timezone('UTC', block_time) < params.as_of
    QUALIFY row_number() OVER (PARTITION BY fund_address ORDER BY block_number DESC, "index" DESC) = 1
)
SELECT '0x' || lower(hex(p.fund_address)) AS fund_address, l.last_transaction_at,
       CAST(date_diff('day', CAST(timezone('UTC', l.last_transaction_at) AS DATE), CAST(params.as_of AS DATE)) AS INTEGER) AS days_idle,
       v.fund_value
FROM pools p
CROSS JOIN params
LEFT JOIN last_tx l ON l.fund_address = p.fund_address
LEFT JOIN latest v ON v.fund_address = p.fund_address
WHERE l.last_transaction_at IS NULL OR timezone('UTC', l.last_transaction_at) < params.as_of - INTERVAL 30 DAY

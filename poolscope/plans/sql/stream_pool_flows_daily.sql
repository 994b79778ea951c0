WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
),
events AS (
    SELECT DISTINCT contract_address, lower(hex(topic1)) AS topic, block_number, "index", block_time
    FROM event_logs
    WHERE lower(hex(topic1)) IN ('97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944', 'fad3d7f9ed107ffa7fc8ce8baa521effc3650ec48a4d1dd36bdb9c4b91db1295')
      AND contract_address IN (SELECT fund_address FROM pools)
)
SELECT '0x' || lower(hex(contract_address)) AS fund_address, CAST(timezone('UTC', block_time) AS DATE) AS day,
       count(*) FILTER (WHERE topic = '97e6c213c123075e233a6f2323f33d8319141b993ab05e9e2f7eb2eda08cb944') AS deposits,
       count(*) FILTER (WHERE topic = 'fad3d7f9ed107ffa7fc8ce8baa521effc3650ec48a4d1dd36bdb9c4b91db1295') AS withdrawals
FROM events
GROUP BY ALL

WITH pools AS (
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
latest AS (
    SELECT * FROM dv
    QUALIFY row_number() OVER (PARTITION BY fund_address ORDER BY block_number DESC, "index" DESC) = 1
),
managers AS (
    SELECT output_0 AS fund_address, min(_manager) AS manager
    FROM fund_creations WHERE call_success AND output_0 IS NOT NULL GROUP BY output_0
),
vals AS (
    SELECT m.manager, count(*) AS pools, count(l.fund_value) AS pools_valued, sum(l.fund_value) AS tvl
    FROM managers m LEFT JOIN latest l ON l.fund_address = m.fund_address
    GROUP BY m.manager
),
invs AS (
    SELECT m.manager, count(DISTINCT t."from") AS investors
    FROM chain_txs t JOIN managers m ON t."to" = m.fund_address
    WHERE t.success
    GROUP BY m.manager
)
SELECT '0x' || lower(hex(v.manager)) AS manager, v.pools, v.pools_valued, v.tvl, coalesce(i.investors, 0) AS investors
FROM vals v LEFT JOIN invs i ON i.manager IS NOT DISTINCT FROM v.manager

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
closes AS (
    SELECT fund_address, day AS date, fund_value, block_number, "index" FROM dv
    QUALIFY row_number() OVER (PARTITION BY fund_address, day ORDER BY block_number DESC, "index" DESC) = 1
),
valued AS (
    SELECT fund_address, date, fund_value,
           max(fund_value) OVER (PARTITION BY fund_address ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM closes
    WHERE fund_value IS NOT NULL
),
scored AS (
    SELECT *,
           CASE WHEN peak > 0 THEN CAST(peak - fund_value AS DOUBLE) / CAST(peak AS DOUBLE) ELSE 0.0 END AS drawdown,
           count(*) OVER (PARTITION BY fund_address) AS closes
    FROM valued
),
trough AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY fund_address ORDER BY drawdown DESC, date) = 1
)
SELECT '0x' || lower(hex(t.fund_address)) AS fund_address, t.closes,
       (SELECT min(v.date) FROM valued v
        WHERE v.fund_address = t.fund_address AND v.date <= t.date AND v.fund_value = t.peak) AS peak_date,
       t.peak AS peak_value, t.date AS trough_date, t.fund_value AS trough_value, t.drawdown AS max_drawdown
FROM trough t

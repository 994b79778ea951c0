WITH params AS (
    SELECT CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of,
           CAST(date_trunc('day', timezone('UTC', max(block_time))) + INTERVAL 1 DAY AS DATE) AS t,
           DATE '2021-07-28' AS start_date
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
closes AS (
    SELECT fund_address, day AS date, fund_value, block_number, "index" FROM dv
    QUALIFY row_number() OVER (PARTITION BY fund_address, day ORDER BY block_number DESC, "index" DESC) = 1
),
cal AS (
    SELECT CAST(d AS DATE) AS day FROM params, range(params.start_date, params.t + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
),
iv AS (SELECT *, lead(date) OVER (PARTITION BY fund_address ORDER BY date) AS next_available_date FROM closes),
filled AS (
    SELECT iv.fund_address, c.day AS date, iv.fund_value
    FROM iv JOIN cal c ON c.day >= iv.date AND (iv.next_available_date IS NULL OR c.day < iv.next_available_date)
),
totals AS (SELECT date, sum(fund_value) AS tvl FROM filled GROUP BY date)
SELECT '0x' || lower(hex(f.fund_address)) AS fund_address, f.date, f.fund_value, t.tvl,
       CASE WHEN t.tvl <> 0 THEN CAST(f.fund_value AS DOUBLE) / CAST(t.tvl AS DOUBLE) END AS share
FROM filled f JOIN totals t ON t.date = f.date

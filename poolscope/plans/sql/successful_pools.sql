WITH pools AS (
    SELECT DISTINCT output_0 AS fund_address FROM fund_creations WHERE call_success AND output_0 IS NOT NULL
)
SELECT '0x' || lower(hex(fund_address)) AS fund_address FROM pools

WITH supply AS (
    SELECT contract_address AS pair, CAST(output_0 AS DECIMAL(38, 0)) * 0.000000000000000001::DECIMAL(38, 18) AS supply
    FROM supply_calls
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY call_block_number DESC, call_index DESC) = 1
)
SELECT '0x' || lower(hex(pair)) AS pair, supply FROM supply

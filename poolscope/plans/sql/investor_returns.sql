WITH f AS (SELECT DISTINCT contract_address, investor, is_deposit, value, shares, evt_block_number, evt_index FROM fund_flows),
p AS (
    SELECT contract_address, value::DOUBLE / shares::DOUBLE AS share_price FROM f WHERE value > 0 AND shares > 0
    QUALIFY row_number() OVER (PARTITION BY contract_address ORDER BY evt_block_number DESC, evt_index DESC) = 1
),
s AS (
    SELECT contract_address, investor,
           coalesce(sum(value) FILTER (is_deposit), 0)::DECIMAL(38, 0) * 0.000000000000000001::DECIMAL(38, 18) AS deposited,
           coalesce(sum(value) FILTER (NOT is_deposit), 0)::DECIMAL(38, 0) * 0.000000000000000001::DECIMAL(38, 18) AS withdrawn,
           sum(CASE WHEN is_deposit THEN shares ELSE -shares END)::DECIMAL(38, 0) * 0.000000000000000001::DECIMAL(38, 18) AS shares_held
    FROM f GROUP BY ALL
),
w AS (SELECT *, CASE WHEN shares_held = 0 THEN 0 ELSE shares_held::DOUBLE * share_price END AS worth FROM s LEFT JOIN p USING (contract_address))
SELECT '0x' || lower(hex(contract_address)) AS fund_address, '0x' || lower(hex(investor)) AS investor, deposited, withdrawn, shares_held,
       share_price, worth, CASE WHEN deposited <> 0 THEN (withdrawn::DOUBLE + worth) / deposited::DOUBLE END AS multiple
FROM w

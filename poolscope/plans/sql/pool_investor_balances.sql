WITH f AS (SELECT DISTINCT ON (evt_block_number, evt_index) * FROM fund_flows)
SELECT evt_block_number AS block_number, evt_index AS "index", evt_block_time AS block_time,
       '0x' || lower(hex(contract_address)) AS fund_address, '0x' || lower(hex(investor)) AS investor, is_deposit,
       shares * 0.000000000000000001::DECIMAL(38, 18) AS shares,
       (sum(CASE WHEN is_deposit THEN shares ELSE -shares END)
           OVER (PARTITION BY contract_address, investor ORDER BY evt_block_number, evt_index))::DECIMAL(38, 0)
           * 0.000000000000000001::DECIMAL(38, 18) AS balance
FROM f

WITH calls AS (
    SELECT * FROM fund_creations
    QUALIFY row_number() OVER (
        PARTITION BY call_tx_hash
        ORDER BY call_block_number NULLS FIRST, output_0 NULLS FIRST, _supportedAssets NULLS FIRST,
                 _manager NULLS FIRST, _fundName NULLS FIRST, _fundSymbol NULLS FIRST, _managerName NULLS FIRST,
                 call_success NULLS FIRST, call_block_time NULLS FIRST
    ) = 1
),
checked AS (
    SELECT *, json_valid(_supportedAssets) AND json_type(_supportedAssets) = 'ARRAY' AS is_array FROM calls
)
SELECT '0x' || lower(hex(call_tx_hash)) AS call_tx_hash,
       '0x' || lower(hex(output_0)) AS fund_address,
       '0x' || lower(hex(_manager)) AS manager,
       _fundName AS fund_name, _fundSymbol AS fund_symbol, _managerName AS manager_name,
       call_success, call_block_number, call_block_time,
       CASE WHEN is_array THEN CAST(json_array_length(_supportedAssets) AS INTEGER) END AS asset_count,
       CASE WHEN is_array THEN coalesce(list_bool_and(list_transform(json_extract(_supportedAssets, '$[*]'),
                lambda e: coalesce(json_type(e, '$.asset') = 'VARCHAR', false))), true)
            ELSE false END AS assets_valid
FROM checked

-- Canonical JSON: compact, object keys sorted, arrays in order; invalid text kept verbatim.
WITH catalog AS (
SELECT DISTINCT
    '0x' || lower(hex(output_0)) AS fund_address,
    _fundName AS fund_name,
    _fundSymbol AS fund_symbol,
    '0x' || lower(hex(_manager)) AS manager,
    _managerName AS manager_name,
    CASE
        WHEN _supportedAssets IS NULL THEN NULL
        WHEN NOT json_valid(_supportedAssets) THEN _supportedAssets
        WHEN json_type(_supportedAssets) = 'ARRAY' THEN
          '[' || array_to_string(list_transform(json_extract(_supportedAssets, '$[*]'), lambda e:
              CASE WHEN json_type(e) = 'OBJECT' THEN
                '{' || array_to_string(list_transform(list_sort(json_keys(e)),
                    lambda k: to_json(k) || ':' || json_extract(e, '$."' || k || '"')::VARCHAR), ',') || '}'
              ELSE e::VARCHAR END), ',') || ']'
        WHEN json_type(_supportedAssets) = 'OBJECT' THEN
          '{' || array_to_string(list_transform(list_sort(json_keys(_supportedAssets)),
              lambda k: to_json(k) || ':' || json_extract(_supportedAssets, '$."' || k || '"')::VARCHAR), ',') || '}'
        ELSE json(_supportedAssets)::VARCHAR
    END AS supported_assets
FROM fund_creations
WHERE call_success
),
arrays AS (
    SELECT fund_address, json_extract(supported_assets, '$[*]') AS elements
    FROM catalog
    WHERE json_valid(supported_assets) AND json_type(supported_assets) = 'ARRAY'
),
asset_rows AS (
    SELECT fund_address AS pool_address, CAST(i - 1 AS INTEGER) AS pos,
           json_extract_string(elements[i], '$.asset') AS asset
    FROM arrays, range(1, len(elements) + 1) AS r(i)
)
SELECT pool_address, pos, asset FROM asset_rows

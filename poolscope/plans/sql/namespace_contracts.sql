SELECT name, '0x' || lower(hex(address)) AS address, base, dynamic, updated_at, created_at, abi, '0x' || lower(hex(code)) AS code
FROM contract_catalog WHERE namespace = 'fundvault_v2'

SELECT version_id, asset_name,
       update_time AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER (PARTITION BY asset_name ORDER BY update_time, version_id) AS valid_to,
       deleted
FROM asset_versions
QUALIFY valid_from <= TIMESTAMP '2024-03-20' AND (valid_to IS NULL OR valid_to >= TIMESTAMP '2024-03-10')

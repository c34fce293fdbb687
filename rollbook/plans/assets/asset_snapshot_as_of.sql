SELECT asset_name, version_id, asset_type, v.update_time AT TIME ZONE 'UTC' AS update_time, body
FROM asset_versions AS v
WHERE epoch_us(v.update_time) <= 1710460800000 * 1000
QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY v.update_time DESC, version_id DESC) = 1 AND NOT deleted

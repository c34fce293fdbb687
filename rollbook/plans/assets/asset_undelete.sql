WITH gone AS (
    SELECT asset_name, update_time AT TIME ZONE 'UTC' AS deleted_at FROM asset_versions
    QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY update_time DESC, version_id DESC) = 1 AND deleted
), restorable AS (
    SELECT * FROM asset_versions WHERE NOT deleted
    QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY update_time DESC, version_id DESC) = 1
)
SELECT asset_name, deleted_at, if(version_id IS NULL, 'nothing_to_restore', 'restored') AS outcome,
       version_id AS restored_version_id, body
FROM gone LEFT JOIN restorable USING (asset_name)

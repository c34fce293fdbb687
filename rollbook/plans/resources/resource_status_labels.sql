WITH labelled AS (
    SELECT *,
           CASE kind
           WHEN 'routes' THEN
               if(route.imported,
                  if(route.direction = 'INCOMING', 'accepted', 'accepted by peer'),
                  if(route.direction = 'INCOMING', 'rejected by config', 'rejected by peer config'))
           WHEN 'nodeGroups' THEN
               CASE WHEN share_settings IS NULL OR share_settings.share_type = 'LOCAL' THEN 'local'
                    WHEN share_settings.share_type = 'ORGANIZATION' THEN 'org'
                    WHEN share_settings.share_type = 'SPECIFIC_PROJECTS'
                    THEN concat('specific_project:',
                                array_to_string(list_sort(map_keys(share_settings.project_map)), ','))
                    ELSE '' END
           ELSE
               CASE WHEN backup_spec.full_spec IS NOT NULL THEN 'FULL'
                    WHEN backup_spec.incremental_spec IS NOT NULL THEN 'INCREMENTAL'
                    ELSE 'UNSPECIFIED' END
           END AS label
    FROM cloud_resources
    WHERE kind IN ('routes', 'nodeGroups', 'backupSchedules')
)
SELECT list_pos, label,
       CASE WHEN kind = 'nodeGroups' THEN (label <> 'local')::VARCHAR END AS shared,
       coalesce(nullif(display_name, ''), string_split(name, '/')[-1])
           || ' (' || coalesce(nullif(replace(state, 'STATE_', ''), ''), '-') || ')' AS title
FROM labelled

SELECT DISTINCT kind, name, string_split(name, '/')[-1] AS resource_id,
       CASE WHEN kind = 'projects' THEN if(resource_id SIMILAR TO '[a-z0-9-]+', NULL, 'project_format')
            WHEN kind <> 'workflows' THEN if(resource_id SIMILAR TO '[0-9]+', NULL, 'digits_only')
            WHEN length(resource_id) NOT BETWEEN 1 AND 64 THEN 'length'
            WHEN NOT regexp_matches(resource_id, '^[A-Za-z]') THEN 'first_character'
            WHEN NOT regexp_matches(resource_id, '[A-Za-z0-9]$') THEN 'last_character'
            WHEN regexp_matches(resource_id, '[^A-Za-z0-9_-]') THEN 'characters' END AS broken_rule
FROM cloud_resources
WHERE kind IN ('projects', 'folders', 'organizations', 'workflows') AND broken_rule IS NOT NULL

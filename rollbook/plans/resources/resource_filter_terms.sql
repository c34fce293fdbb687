WITH verdicts AS (
    SELECT list_pos,
           deprecated.state IS DISTINCT FROM 'OBSOLETE' AS not_obsolete,
           len([w FOR w IN regexp_extract_all(description, '[A-Za-z0-9]+') IF w ILIKE 'cloud%']) > 0 AS has_word,
           list_contains(members, 'link-7') OR list_contains(map_keys(labels), 'temp') AS has_member,
           regexp_matches(name, 'zones/[a-z]+-west') AS pattern,
           string_split(name, '/')[-1] LIKE 'm%a-%5' AS wildcard,
           display_name IS NULL AND description IS NULL AS absent,
           display_name <> '' OR description <> '' AS described,
           create_time > TIMESTAMPTZ '2024-03-17 00:00:00+00' AS recent,
           labels['env'] IN ('prod', 'test') AS any_of,
           any_of IS NOT TRUE AS none_of,
           state = 'ACTIVE' AND kind IN ('projects', 'folders') AS aliased
    FROM cloud_resources
)
SELECT filter_name, list_pos
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (list_pos)) INTO NAME filter_name VALUE passes)
WHERE passes

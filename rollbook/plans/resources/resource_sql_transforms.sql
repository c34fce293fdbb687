WITH kept AS (
    SELECT *, string_split(name, '/') AS segments
    FROM cloud_resources
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
        AND segments[3] IN ('zones', 'locations')
        AND NOT coalesce(list_has_all(map_keys(labels), ['env', 'team']), false)
), records AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY label_key) AS label_no
    FROM (SELECT name, unnest(map_keys(labels)) AS label_key, unnest(map_values(labels)) AS label_value FROM kept)
    WHERE label_value IS NOT NULL
)
SELECT name, coalesce(label_no, 0)::INT AS label_no, label_key, label_value,
       coalesce(nullif(segments[2], ''), '-') AS project_id,
       coalesce(nullif(segments[4], ''), '-') AS location,
       coalesce(nullif(segments[-1], ''), '-') AS resource_id,
       if(description != '', 'YES', 'NO') AS described,
       if(ttl_seconds != 0, 'YES', 'NO') AS has_ttl,
       if(soft_deleted, 'YES', 'NO') AS deleted,
       if(len(members) > 0, 'YES', 'NO') AS has_members
FROM kept LEFT JOIN records USING (name)

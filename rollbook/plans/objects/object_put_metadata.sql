WITH chosen AS (
    SELECT bucket_name, object_path, list_sort(coalesce(map_entries(metadata), [])) AS old_pairs
    FROM ${objects/live_objects}
    WHERE site = 'source' AND regexp_matches(object_path, '^(images/|images/2024/|exports/2024/)')
), edited AS (
    SELECT *,
           list_sort(
               [p FOR p IN old_pairs IF p.key NOT IN ('Content-Disposition', 'Content-Language', 'Cache-Control')
                                        AND NOT starts_with(p.key, 'x-meta-')]
               || map_entries(MAP {'Content-Disposition': 'inline', 'Content-Language': 'en'})
           ) AS new_pairs
    FROM chosen
)
SELECT bucket_name, object_path,
       [concat(p.key, '=', p.value) FOR p IN new_pairs] AS entries,
       new_pairs IS DISTINCT FROM old_pairs AS changed
FROM edited

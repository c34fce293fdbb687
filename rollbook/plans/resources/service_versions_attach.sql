WITH listed AS (
    SELECT * FROM cloud_resources WHERE kind IN ('services', 'versions')
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
)
SELECT s.name AS service_name, count(v.name) AS num_versions,
       list_sort(coalesce(list(string_split(v.name, '/')[-1]) FILTER (v.name IS NOT NULL), [])) AS version_ids
FROM listed AS s LEFT JOIN listed AS v ON v.kind = 'versions' AND v.parent = s.name
WHERE s.kind = 'services'
GROUP BY s.name

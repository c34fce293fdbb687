WITH expected AS (
    SELECT name, parent, (SELECT count(DISTINCT point_id) FROM metric_points WHERE resource_name = name) AS sent
    FROM cloud_resources
    WHERE kind = 'instances'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name) AND labels['monitored'] = 'true'
)
SELECT parent, count(*) AS expected, count(*) FILTER (sent > 0) AS reporting, sum(sent)::BIGINT AS points,
       coalesce(list(name ORDER BY name) FILTER (sent = 0), []) AS unreachable
FROM expected
GROUP BY parent

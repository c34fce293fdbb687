WITH monitored AS (
    SELECT name AS resource_name
    FROM (FROM cloud_resources WHERE kind = 'instances' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name))
    WHERE labels['monitored'] = 'true'
), times AS (
    SELECT resource_name, point_time AT TIME ZONE 'UTC' AS seen
    FROM metric_points SEMI JOIN monitored USING (resource_name)
    UNION
    SELECT resource_name, unnest([TIMESTAMP '2024-03-01', TIMESTAMP '2024-03-31']) FROM monitored
)
SELECT resource_name, lag(seen) OVER (PARTITION BY resource_name ORDER BY seen) AS silent_from, seen AS silent_to
FROM times
WHERE seen BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-03-31'
QUALIFY silent_to > silent_from + INTERVAL 1 HOUR

WITH points AS (
    SELECT * FROM ${metrics/finite_points} WHERE metric_type = 'cpu/utilization'
    QUALIFY point_id = max(point_id) OVER (PARTITION BY resource_name, point_time)
), marked AS (
    SELECT *,
           lag(reading) OVER series > 0.9 AND point_time <= lag(point_time) OVER series + INTERVAL 5 MINUTE
               AS goes_on
    FROM points
    WINDOW series AS (PARTITION BY resource_name ORDER BY point_time)
), runs AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY resource_name ORDER BY point_time) AS run
    FROM marked
    WHERE reading > 0.9
)
SELECT resource_name, min(point_time) AS started_at, max(point_time) AS ended_at,
       count(*) AS points, max(reading) AS peak
FROM runs
GROUP BY resource_name, run
HAVING ended_at >= started_at + INTERVAL 5 MINUTE

WITH points AS (
    SELECT * FROM ${metrics/finite_points} WHERE metric_kind = 'CUMULATIVE'
    QUALIFY point_id = max(point_id) OVER (PARTITION BY resource_name, metric_type, point_time)
), steps AS (
    SELECT *,
           reading - lag(reading) OVER series AS change,
           (epoch_us(point_time) - epoch_us(lag(point_time) OVER series)) / 1e6 AS step_seconds
    FROM points
    WINDOW series AS (PARTITION BY resource_name, metric_type ORDER BY point_time)
)
SELECT resource_name, metric_type, date_trunc('hour', point_time) AS period_start,
       sum(if(change < 0, reading, change)) AS increase, sum(step_seconds) AS seconds, increase / seconds AS rate
FROM steps
WHERE change IS NOT NULL
GROUP BY 1, 2, 3

SELECT resource_name, metric_type, time_bucket(INTERVAL 10 MINUTE, point_time) AS period_start,
       count(*) AS points, avg(reading) AS mean_value, max(reading) AS max_value
FROM ${metrics/finite_points}
WHERE metric_kind = 'GAUGE' AND received_at <= point_time + INTERVAL 1 HOUR
GROUP BY ALL

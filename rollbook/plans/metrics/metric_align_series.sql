SELECT resource_name, metric_type, date_trunc('hour', point_time) AS period_start, count(*) AS points,
       avg(reading) AS mean_value, min(reading) AS min_value, max(reading) AS max_value, sum(reading) AS sum_value
FROM ${metrics/finite_points}
WHERE metric_kind = 'GAUGE' AND point_time >= TIMESTAMP '2024-03-02' AND point_time < TIMESTAMP '2024-03-30'
GROUP BY ALL

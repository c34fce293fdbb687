SELECT DISTINCT * REPLACE (point_time AT TIME ZONE 'UTC' AS point_time, received_at AT TIME ZONE 'UTC' AS received_at)
FROM metric_points
WHERE isfinite(reading)

SELECT project_id, date_trunc('hour', logged_at) AS window_start,
       count(*) AS entries, count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS errors
FROM ${logs/entries}
WHERE received_at <= TIMESTAMP '2024-03-20 12:30:00'
GROUP BY ALL

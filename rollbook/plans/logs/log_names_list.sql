SELECT project_id, log_name, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM ${logs/entries}
WHERE log_name IS NOT NULL
GROUP BY ALL

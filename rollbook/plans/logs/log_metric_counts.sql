WITH hours AS (
    SELECT project_id, date_trunc('hour', logged_at) AS period_start,
           count(*) FILTER (severity IN ('ERROR', 'CRITICAL')) AS errors,
           count(*) FILTER (http_request.status >= 500) AS failed_requests,
           count(*) FILTER (contains(text_payload, 'Traceback')) AS tracebacks
    FROM ${logs/entries}
    GROUP BY ALL
)
SELECT metric, project_id, period_start, entries
FROM (UNPIVOT hours ON errors, failed_requests, tracebacks INTO NAME metric VALUE entries)
WHERE entries > 0

WITH entries AS (SELECT *, contains(log_name, 'audit.example%2F') IS TRUE AS is_audit FROM ${logs/entries})
SELECT 'audit' AS sink, entry_id, project_id, logged_at FROM entries WHERE is_audit
UNION ALL
SELECT 'errors', entry_id, project_id, logged_at FROM entries
WHERE severity IN ('ERROR', 'CRITICAL') OR http_request.status >= 500
UNION ALL
SELECT 'default', entry_id, project_id, logged_at FROM entries WHERE NOT is_audit AND severity IS DISTINCT FROM 'DEBUG'

SELECT entry_id, project_id, log_name, logged_at, severity, http_request.status AS status, text_payload
FROM ${logs/entries}
WHERE logged_at BETWEEN TIMESTAMP '2024-03-10' AND TIMESTAMP '2024-03-16 23:59:59'
  AND severity IN ('WARNING', 'ERROR', 'CRITICAL')

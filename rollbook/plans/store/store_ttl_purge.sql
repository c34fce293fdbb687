SELECT db_name, row_key, change_seq, expires_at
FROM ${store/session_changes}
WHERE next_ts IS NULL AND change_type <> 'DELETE' AND (expires_at IS NULL OR expires_at > TIMESTAMP '2024-03-31')

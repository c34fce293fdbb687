SELECT change_seq, db_name, row_key, greatest(expires_at, source_ts) AS expired_at
FROM ${store/session_changes}
WHERE change_type <> 'DELETE' AND expires_at IS NOT NULL
  AND if(next_ts IS NULL, expired_at <= TIMESTAMP '2024-03-31', expired_at < next_ts)

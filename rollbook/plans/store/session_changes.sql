SELECT *,
       CASE WHEN regexp_full_match(doc ->> '$.expires_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(doc ->> '$.expires_at', '%Y-%m-%dT%H:%M:%SZ') END AS expires_at,
       lead(source_ts) OVER (PARTITION BY db_name, row_key ORDER BY source_ts, change_seq) AS next_ts
FROM ${store/changes}
WHERE table_name = 'sessions'

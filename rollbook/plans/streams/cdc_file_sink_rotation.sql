SELECT change_seq, concat_ws('/', db_name, table_name, (c.source_ts AT TIME ZONE 'UTC')::DATE) AS folder,
       row_key, change_type,
       c.source_ts AT TIME ZONE 'UTC' AS source_ts, c.received_at AT TIME ZONE 'UTC' AS received_at, payload
FROM row_changes AS c

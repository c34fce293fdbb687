SELECT change_seq, db_name || '_' || table_name AS target_table, row_key, change_type, source_ts, payload
FROM ${store/changes}

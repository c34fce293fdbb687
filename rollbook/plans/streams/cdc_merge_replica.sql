SELECT db_name, table_name, row_key, change_seq, source_ts, payload FROM ${store/live_rows}

SELECT * FROM ${store/changes}
QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_key ORDER BY source_ts DESC, change_seq DESC) = 1
    AND change_type <> 'DELETE'

WITH imported AS (
    SELECT * FROM ${store/snapshot_rows} WHERE db_name IN ('shop_eu', 'shop_us') AND table_name = 'accounts'
)
SELECT db_name, table_name, row_key, change_seq, payload, 'imported' AS origin FROM imported
UNION ALL
SELECT db_name, table_name, row_key, change_seq, payload, 'kept'
FROM ${store/live_rows} ANTI JOIN imported USING (db_name, table_name, row_key)

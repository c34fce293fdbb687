SELECT db_name, table_name, row_key, change_seq, source_ts, payload
FROM ${store/snapshot_rows}
WHERE db_name IN ('shop_eu', 'shop_us') AND table_name IN ('accounts', 'shipments')

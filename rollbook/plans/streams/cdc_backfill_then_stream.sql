SELECT db_name, table_name, row_key, change_seq,
       if(source_ts > TIMESTAMP '2024-03-10', 'stream', 'backfill') AS origin,
       list_sort([k FOR k IN json_keys(doc) IF table_name <> 'accounts' OR k NOT IN ('tel_home', 'tel_work')])
           AS column_names
FROM ${store/live_rows}
WHERE db_name IN ('shop_eu', 'shop_us', 'shop_apac') AND table_name <> 'scratch'
  AND (origin = 'stream' OR table_name <> 'sessions')

SELECT db_name, table_name,
       count(*) AS rows_before,
       count(*) FILTER (db_name IN ('sandbox', 'shop_apac') AND table_name IN ('sessions', 'scratch')) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM ${store/live_rows}
GROUP BY db_name, table_name

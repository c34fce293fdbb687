SELECT db_name, table_name, row_key, entry.key AS column_name, entry.value ->> '$' AS cell
FROM ${store/live_rows}, json_each(doc) AS entry
WHERE (starts_with(row_key, 'store1#') OR starts_with(row_key, 'store23#'))
  AND (entry.key = 'address' OR starts_with(entry.key, 'tel'))

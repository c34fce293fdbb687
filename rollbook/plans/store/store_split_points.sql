WITH placed AS (
    SELECT db_name, table_name, row_key,
           (row_number() OVER (PARTITION BY db_name, table_name ORDER BY row_key) - 1) * 4
               // count(*) OVER (PARTITION BY db_name, table_name) AS part
    FROM ${store/live_rows}
)
SELECT db_name, table_name, min(row_key) AS split_key, count(*) AS row_count
FROM placed
GROUP BY db_name, table_name, part

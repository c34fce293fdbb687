WITH overdue AS (
    SELECT DISTINCT change_seq, db_name, table_name, source_ts + INTERVAL 900 SECONDS AS due_at, received_at,
           (epoch_us(received_at) - epoch_us(source_ts)) // 1000 AS lag_ms
    FROM row_changes
    WHERE change_type != 'SNAPSHOT' AND received_at > due_at
), opened AS (
    SELECT *, coalesce(due_at > max(received_at) OVER (
        PARTITION BY db_name, table_name ORDER BY due_at, change_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM overdue
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY db_name, table_name ORDER BY due_at, change_seq) AS breach FROM opened
)
SELECT db_name, table_name, min(due_at) AS breach_from, max(received_at) AS breach_to, count(*) AS overdue_changes,
       max(lag_ms) AS worst_lag_ms
FROM numbered
GROUP BY db_name, table_name, breach

WITH indexed AS (
    SELECT row_number() OVER (ORDER BY logged_at, entry_id) - 1 AS row_index,
           entry_id, logged_at, project_id, severity,
           count(*) OVER () // 2 AS half
    FROM ${logs/entries}
)
SELECT 'first' AS page, * EXCLUDE (half) FROM indexed WHERE row_index < 100
UNION ALL
SELECT 'middle', * EXCLUDE (half) FROM indexed WHERE row_index BETWEEN half AND half + 99

WITH wanted AS ${registry/wanted_locations},
cells AS (
    SELECT entry.key AS field, entry.value ->> '$' AS value FROM wanted, json_each(doc) AS entry
), counts AS (
    SELECT field, value, count(value) AS n FROM cells GROUP BY ALL
)
SELECT field,
       sum(n)::BIGINT AS non_null,
       ((SELECT count(*) FROM wanted) - sum(n))::BIGINT AS missing,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count
FROM counts
GROUP BY field

WITH cells AS (
    SELECT kind, list_pos, entry.key AS column_name, entry.value::VARCHAR NOT IN ('null', '""', '[]', '{}') AS has_value
    FROM (SELECT kind, list_pos, to_json(r) AS doc FROM cloud_resources AS r), json_each(doc) AS entry
    WHERE entry.key NOT IN ('list_pos', 'name', 'kind', 'feed')
)
SELECT kind, count(DISTINCT list_pos) AS listed,
       coalesce(list(DISTINCT column_name ORDER BY column_name) FILTER (has_value), []) AS shown_columns
FROM cells
GROUP BY kind

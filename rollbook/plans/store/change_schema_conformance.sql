WITH messages AS (
    SELECT *, table_name IN (SELECT table_name FROM column_catalog) AS declared
    FROM ${store/changes}
    WHERE change_type <> 'DELETE'
), cells AS (
    SELECT change_seq, table_name, entry.key AS column_name, entry.value::VARCHAR AS written, entry.value ->> '$' AS v
    FROM messages, json_each(doc) AS entry
    WHERE declared
), expected AS (
    SELECT change_seq, column_catalog.* FROM messages JOIN column_catalog USING (table_name) WHERE doc IS NOT NULL
), verdicts AS (
    SELECT change_seq, column_name, table_name,
           CASE WHEN data_type IS NULL THEN 'unknown_column'
                WHEN v IS NULL THEN if(is_nullable, NULL, 'missing')
                WHEN NOT CASE data_type WHEN 'bigint' THEN regexp_full_match(written, '-?\d+')
                                        WHEN 'boolean' THEN written IN ('true', 'false')
                                        ELSE starts_with(written, '"') END THEN 'wrong_type'
                WHEN CASE data_type
                     WHEN 'varchar' THEN length(v) > max_length
                     WHEN 'enum' THEN NOT list_contains(enum_values, v)
                     WHEN 'bigint' THEN try_cast(v AS BIGINT) IS NULL
                     WHEN 'timestamp' THEN NOT regexp_full_match(v, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                                           OR try_strptime(v, '%Y-%m-%dT%H:%M:%SZ') IS NULL
                     WHEN 'decimal' THEN NOT regexp_full_match(v, '-?\d+(\.\d+)?')
                                         OR length(split_part(ltrim(v, '-'), '.', 1)) > num_precision - num_scale
                                         OR length(split_part(v, '.', 2)) > num_scale
                     END THEN 'bad_value'
           END AS problem
    FROM cells FULL JOIN expected USING (change_seq, table_name, column_name)
)
SELECT * FROM verdicts WHERE problem IS NOT NULL
UNION ALL
SELECT change_seq, '', table_name, if(declared, 'unreadable', 'unknown_table')
FROM messages
WHERE NOT declared OR doc IS NULL

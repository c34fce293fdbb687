WITH split AS (
    SELECT file_name, line_id, regexp_replace(line, '\r$', '') AS text,
           line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
           END AS fields
    FROM country_lines
), named AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM split WHERE is_header
), cells AS (
    SELECT named.*, line_id,
           if(fields[column_no] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, fields[column_no]) AS cell,
           regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number,
           regexp_full_match(cell, ' *[+-]?[0-9]+ *') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_integer
    FROM named LEFT JOIN split
        ON split.file_name = named.file_name AND NOT is_header AND text != '' AND len(fields) <= width
)
SELECT file_name, column_no, column_name,
       CASE WHEN bool_and(is_integer) FILTER (cell IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type,
       count(cell) AS present,
       count(line_id) - count(cell) AS missing,
       arg_min(cell, line_id) FILTER (NOT is_integer AND cell IS NOT NULL) AS first_non_integer,
       arg_min(cell, line_id) FILTER (NOT is_number) AS first_non_number
FROM cells
GROUP BY file_name, column_no, column_name

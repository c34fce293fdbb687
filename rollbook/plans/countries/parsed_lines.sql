WITH lines AS (
    SELECT line_id, file_name, regexp_replace(line, '\r$', '') || ',' AS line FROM country_lines WHERE line_no > 1
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*)?,){6}')
                THEN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) END AS written
    FROM lines
), decoded AS (
    SELECT *,
           [nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NA') FOR f IN written] AS fields
    FROM split
), checked AS (
    SELECT *,
           regexp_full_match(fields[3], '[0-9]{1,4}') AS year_ok,
           [regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?') FOR f IN fields[4:6]] AS measure_ok
    FROM decoded
)
SELECT line_id, file_name,
       CASE WHEN fields IS NULL THEN 'malformed'
            WHEN NOT year_ok OR list_contains(measure_ok, false) THEN 'bad_value'
            ELSE 'ok' END AS status,
       fields[1] AS country,
       fields[2] AS continent,
       CASE WHEN year_ok THEN fields[3] END::INT AS year,
       CASE WHEN measure_ok[1] THEN fields[4] END::DOUBLE AS life_exp,
       CASE WHEN measure_ok[2] THEN fields[5] END::DOUBLE AS pop,
       CASE WHEN measure_ok[3] THEN fields[6] END::DOUBLE AS gdp_percap
FROM checked

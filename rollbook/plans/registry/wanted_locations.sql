WITH readable AS (
    SELECT record_no, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM registry_records
), written AS (
    SELECT *,
           doc ->> '$.location_start_date' AS start_text,
           doc ->> '$.location_end_date' AS end_text,
           '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?' AS layout
    FROM readable
), dated AS (
    SELECT record_no, doc,
           CASE WHEN regexp_full_match(start_text, layout) THEN try_cast(start_text AS TIMESTAMP) END AS start_date,
           CASE WHEN regexp_full_match(end_text, layout) THEN try_cast(end_text AS TIMESTAMP) END AS end_date
    FROM written
)
SELECT * FROM dated
WHERE starts_with(doc ->> '$.naic_code', '51') AND start_date > TIMESTAMP '2018-01-01'

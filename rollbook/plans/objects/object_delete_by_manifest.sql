WITH live AS (
    SELECT * FROM ${objects/live_objects} WHERE site = 'source'
), lines AS (
    SELECT unnest(regexp_split_to_array(content, '\r?\n')[2:]) || ',' AS line
    FROM live
    WHERE starts_with(object_path, 'manifests/')
), fields AS (
    SELECT [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line, '("(?:[^"]|"")+"|[^",][^,]*),', 1)] AS pair
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")+"|[^",][^,]*),){2}')
), entries AS (
    SELECT pair[1] AS bucket_name, pair[2] AS object_path, count(*) AS mentions FROM fields GROUP BY ALL
)
SELECT entries.*, if(revision IS NULL, 'not_found', 'deleted') AS outcome, size_bytes AS freed_bytes
FROM entries LEFT JOIN live USING (bucket_name, object_path)

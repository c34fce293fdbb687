WITH live AS (
    SELECT * FROM ${objects/live_objects} WHERE site = 'source'
), copies AS (
    SELECT bucket_name, object_path AS source_path,
           'archive/' || ltrim(object_path, '/') AS destination_path, size_bytes
    FROM live
)
SELECT copies.*,
       CASE WHEN regexp_matches(destination_path, '/\.+(/|$)') THEN 'unsafe'
            WHEN live.revision IS NOT NULL THEN 'overwritten'
            ELSE 'created' END AS outcome
FROM copies LEFT JOIN live ON live.bucket_name = copies.bucket_name AND live.object_path = destination_path

WITH outcomes AS (
    SELECT *,
           CASE WHEN regexp_matches(object_path, '^tmp/|^.*\.bak$|/\.+(/|$)') THEN if(r IS NULL, NULL, 'skipped')
                WHEN s IS NULL THEN NULL
                WHEN needs_copy THEN 'copied'
                WHEN needs_mtime THEN 'touched'
                ELSE 'kept' END AS outcome
    FROM ${objects/object_pairs}
)
SELECT bucket_name, object_path,
       if(outcome = 'copied', s.size_bytes, r.size_bytes) AS size_bytes,
       if(outcome = 'copied', s.md5_hex, r.md5_hex) AS md5_hex,
       if(outcome IN ('copied', 'touched'), s.mtime, r.mtime) AS mtime,
       outcome
FROM outcomes
WHERE outcome IS NOT NULL

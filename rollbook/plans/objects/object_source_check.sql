WITH tested AS (
    SELECT bucket_name || '/' || object_path AS url,
           unnest(['*/logs/**.gz', '*/manifests/*', 'velmora-media/*.bak']) AS source,
           unnest([regexp_full_match(url, '(?s)[^/]*/logs/.*\.gz'),
                   regexp_full_match(url, '[^/]*/manifests/[^/]*'),
                   regexp_full_match(url, 'velmora-media/[^/]*\.bak')]) AS hit
    FROM ${objects/live_objects}
    WHERE site = 'source'
)
SELECT source, CASE count(DISTINCT url) FILTER (hit) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS plurality,
       if(plurality = 'one', min(url) FILTER (hit), NULL) AS only_object
FROM tested
GROUP BY source

WITH tested AS (
    SELECT bucket_name, object_path,
           unnest(['logs/**.gz', 'images/202?/*/*.png', '**/tmp/*', '*']) AS pattern,
           unnest([regexp_full_match(object_path, '(?s)logs/.*\.gz'),
                   regexp_full_match(object_path, 'images/202[^/]/[^/]*/[^/]*\.png'),
                   regexp_full_match(object_path, '(?s).*/tmp/[^/]*'),
                   NOT contains(object_path, '/')]) AS hit
    FROM ${objects/live_objects}
    WHERE site = 'source'
)
SELECT pattern, bucket_name,
       count(*) FILTER (hit) AS objects,
       CASE objects WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS plurality,
       min(object_path) FILTER (hit) AS first_path
FROM tested
GROUP BY pattern, bucket_name

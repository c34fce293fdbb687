WITH images AS (
    SELECT name AS image, packages, base_images FROM cloud_resources WHERE kind = 'images'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), versions AS (
    SELECT image, i, p.name AS package, generate_subscripts(p.versions, 1) AS j, unnest(p.versions) AS v
    FROM (SELECT image, generate_subscripts(packages, 1) AS i, unnest(packages) AS p FROM images)
), nearest AS (
    SELECT image, first(b.url ORDER BY b.distance, i) AS url
    FROM (SELECT image, generate_subscripts(base_images, 1) AS i, unnest(base_images) AS b FROM images)
    WHERE b.url IS NOT NULL AND b.distance IS NOT NULL
    GROUP BY image
)
SELECT image, row_number() OVER (PARTITION BY image ORDER BY package NULLS LAST, i, j)::INT AS line_no,
       package, v.version AS version, v.revision AS revision,
       string_split(if(contains(url, '//'), substr(url, strpos(url, '//') + 2), url), '@')[1] AS base_image
FROM versions LEFT JOIN nearest USING (image)
WHERE v IS NOT NULL

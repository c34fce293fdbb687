WITH objects AS (
    SELECT *, string_split(object_path, '/') AS pieces FROM ${objects/live_objects} WHERE site = 'source'
), usage AS (
    SELECT bucket_name, folder, count(*) AS objects, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM (
        SELECT *, unnest([''] || [array_to_string(pieces[:n], '/') || '/' FOR n IN range(1, len(pieces))]) AS folder
        FROM objects
    )
    GROUP BY ALL
)
SELECT *,
       CASE WHEN total_bytes <= 0 THEN '-'
            WHEN total_bytes >> 10 = 0 THEN total_bytes || ' B'
            WHEN total_bytes >> 20 = 0 THEN (total_bytes >> 10) || ' KiB'
            WHEN total_bytes >> 30 = 0 THEN (total_bytes >> 20) || ' MiB'
            WHEN total_bytes >> 40 = 0 THEN (total_bytes >> 30) || ' GiB'
            ELSE (total_bytes >> 40) || ' TiB' END AS size_text
FROM usage

SELECT bucket_name, object_path,
       CASE WHEN s IS NULL THEN 'remove'
            WHEN needs_copy THEN 'copy'
            WHEN needs_mtime THEN 'mtime_src_to_dst'
            WHEN s.posix IS NOT NULL AND s.posix IS DISTINCT FROM r.posix THEN 'posix_src_to_dst' END AS action,
       CASE WHEN needs_copy THEN s.size_bytes END AS copy_size
FROM ${objects/object_pairs}
WHERE action IS NOT NULL

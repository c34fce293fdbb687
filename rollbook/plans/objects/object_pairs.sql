WITH live AS ${objects/live_objects}
SELECT bucket_name, object_path, s, r,
       r IS NULL OR s.size_bytes IS NULL OR r.size_bytes IS NULL OR s.size_bytes <> r.size_bytes
           OR coalesce(lower(s.md5_hex) <> lower(r.md5_hex), false) AS needs_copy,
       s.mtime IS NOT NULL AND s.mtime IS DISTINCT FROM r.mtime AS needs_mtime
FROM (SELECT bucket_name, object_path, live AS s FROM live WHERE site = 'source')
FULL JOIN (SELECT bucket_name, object_path, live AS r FROM live WHERE site = 'replica') USING (bucket_name, object_path)

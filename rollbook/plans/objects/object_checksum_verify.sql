SELECT revision, strlen(content) AS actual_bytes, md5(content) AS actual_md5,
       CASE WHEN size_bytes <> actual_bytes THEN 'size_mismatch'
            WHEN md5_hex IS NULL THEN 'no_hash'
            WHEN lower(md5_hex) <> actual_md5 THEN 'hash_mismatch'
            ELSE 'ok' END AS verdict,
       lower(right(hex(encode(content)), 32)) AS tail_hex
FROM storage_objects
WHERE content IS NOT NULL

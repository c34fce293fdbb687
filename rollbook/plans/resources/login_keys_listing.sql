SELECT name,
       coalesce(nullif(string_split(parent, '/')[2], ''), '-') AS user_id,
       coalesce(nullif(string_split(name, '/')[-1], ''), '-') AS fingerprint,
       nullif(regexp_extract(content, '[^\x20\x09-\x0D]+'), '') AS key_type,
       CASE WHEN expire_usec <> 0 AND expire_usec BETWEEN -62135596800000000 AND 253402300799999999
            THEN strftime(make_timestamp(expire_usec), '%Y-%m-%dT%H:%M:%SZ') ELSE '-' END AS expiry
FROM (FROM cloud_resources WHERE kind = 'sshPublicKeys' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name))
WHERE soft_deleted IS NOT TRUE

WITH resources AS (
    SELECT name, make_timestamp(nullif(expire_usec, 0)) AS expiry, CASE WHEN ttl_seconds >= 0 THEN ttl_seconds END AS s
    FROM cloud_resources
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name) AND (expire_usec IS NOT NULL OR ttl_seconds IS NOT NULL)
)
SELECT name,
       strftime(expiry, '%Y-%m-%dT%H:%M:%SZ') AS expires_text,
       (expiry < TIMESTAMP '2024-03-31') IS TRUE AS expired,
       strftime(TIMESTAMP '2024-03-31' + to_seconds(s), '%Y-%m-%dT%H:%M:%SZ') AS renewed_text,
       if(s = 0, '0s', concat(nullif(s // 86400, 0) || 'd', nullif(s // 3600 % 24, 0) || 'h',
                              nullif(s // 60 % 60, 0) || 'm', nullif(s % 60, 0) || 's')) AS ttl_text
FROM resources

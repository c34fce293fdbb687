WITH stored AS (
    SELECT *, string_split(name, '/')[-1] AS fingerprint FROM cloud_resources WHERE kind = 'sshPublicKeys'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), requests AS (
    SELECT request_id, target, argument, regexp_extract_all(argument, '[^[:space:]]+')[:2][-1] AS word
    FROM api_requests
    WHERE verb = 'find_key'
), hits AS (
    SELECT request_id,
           min(fingerprint) FILTER (fingerprint = argument AND word IS NOT NULL) AS exact,
           arg_min(fingerprint, list_pos) FILTER (contains(content, word)) AS by_content
    FROM requests LEFT JOIN stored ON parent = target
    GROUP BY request_id
)
SELECT request_id,
       CASE WHEN exact IS NOT NULL THEN 'fingerprint' WHEN by_content IS NOT NULL THEN 'content' ELSE 'none' END
           AS matched_by,
       coalesce(exact, by_content) AS fingerprint
FROM hits

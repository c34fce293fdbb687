SELECT * REPLACE (source_ts AT TIME ZONE 'UTC' AS source_ts),
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS doc
FROM (SELECT DISTINCT * FROM row_changes)

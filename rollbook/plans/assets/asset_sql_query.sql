WITH current_assets AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM asset_versions
    QUALIFY row_number() OVER (PARTITION BY asset_name ORDER BY update_time DESC, version_id DESC) = 1 AND NOT deleted
)
SELECT regexp_extract_all(asset_name, '/projects/([^/]*)', 1)[1] AS project_id,
       asset_type,
       CASE WHEN json_type(doc, '$.spec.tier') = 'VARCHAR' THEN doc ->> '$.spec.tier' END AS tier,
       count(*) AS assets,
       sum(CASE WHEN json_type(doc, '$.spec.replicas') IN ('BIGINT', 'UBIGINT')
                THEN (doc ->> '$.spec.replicas')::BIGINT ELSE 0 END)::BIGINT AS total_replicas
FROM current_assets
GROUP BY ALL

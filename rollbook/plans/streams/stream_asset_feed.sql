WITH taken AS (
    SELECT *, row_number() OVER (ORDER BY update_time, version_id) AS age_rank
    FROM asset_versions
    WHERE asset_type IN ('apps.cloud.example/Service', 'apps.cloud.example/Job')
), seen AS (
    SELECT *,
           max(age_rank) OVER (
               PARTITION BY asset_name ORDER BY received_at, version_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS prior_rank
    FROM taken
)
SELECT v.version_id, v.asset_name,
       CASE WHEN p.age_rank > v.age_rank THEN 'stale'
            WHEN v.deleted THEN 'deleted'
            WHEN p.deleted IS NOT FALSE THEN 'created'
            ELSE 'updated' END AS notice,
       p.version_id AS prior_version_id
FROM seen AS v LEFT JOIN taken AS p ON p.age_rank = v.prior_rank

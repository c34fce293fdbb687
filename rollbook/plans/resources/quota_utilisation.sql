WITH locations AS (
    SELECT * FROM cloud_resources WHERE kind = 'locations' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), totals AS (
    SELECT region, q.metric AS metric, sum(q.quota_usage) AS used, sum(q.quota_limit) AS provisioned
    FROM (SELECT string_split(name, '/')[-1] AS region, unnest(quotas) AS q FROM locations)
    WHERE q.metric IS NOT NULL AND isfinite(q.quota_usage) AND isfinite(q.quota_limit)
    GROUP BY ALL
)
SELECT *, used / nullif(provisioned, 0) AS utilisation,
       CASE WHEN provisioned = 0 THEN '<n/a>'
            ELSE concat(floor(used)::HUGEINT, ' / ', floor(provisioned)::HUGEINT,
                        ' (', floor(100 * used / provisioned)::HUGEINT, '%)') END AS summary
FROM totals

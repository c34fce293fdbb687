SELECT name,
       string_split(name, '/')[4] AS zone,
       [m.setting FOR m IN metadata IF m.attribute = 'apiVersion'][1] AS api_version,
       CASE WHEN done IS NOT TRUE THEN 'WAITING'
            WHEN error IS NULL THEN 'SUCCESS'
            WHEN error.code = 4 THEN 'TIMEOUT'
            ELSE 'FAILURE' END AS status,
       concat(left(error.message, 80), if(length(error.message) > 80, '..', '')) AS failure_reason,
       list_contains([d.reason FOR d IN error.details], 'CONCURRENT_OPERATIONS_QUOTA_EXCEEDED') IS TRUE AS quota_error
FROM (SELECT * FROM cloud_operations QUALIFY poll_id = max(poll_id) OVER (PARTITION BY name))
WHERE verb IN ('create', 'update', 'delete') AND api_version IS DISTINCT FROM 'v1internal1'

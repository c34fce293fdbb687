SELECT project_id, service, count(*) AS requests, count(ms) AS measured,
       quantile_cont(ms, 0.5) AS p50, quantile_cont(ms, 0.9) AS p90, quantile_cont(ms, 0.99) AS p99
FROM (
    SELECT *, CASE WHEN isfinite(http_request.latency_ms) THEN http_request.latency_ms END AS ms
    FROM ${logs/entries}
    WHERE http_request IS NOT NULL
)
GROUP BY project_id, service

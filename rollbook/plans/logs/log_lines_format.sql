SELECT entry_id,
       string_split(log_name, '%2F')[2] AS log_type,
       CASE WHEN log_type = 'requests'
            THEN concat(stamp, ' ', request.request_method, ' ', request.status, ' ', request.request_url)
            WHEN log_type IN ('stdout', 'stderr') THEN concat(stamp, ' ', text_payload)
            ELSE '' END AS line
FROM (SELECT *, http_request AS request, strftime(logged_at, '%Y-%m-%d %H:%M:%S') AS stamp FROM ${logs/entries})

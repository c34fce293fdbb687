SELECT project_id, http_request.remote_ip AS client_ip, count(DISTINCT entry_id) AS requests,
       CASE WHEN regexp_full_match('.' || client_ip, '(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){4}')
            THEN string_split(client_ip, '.')::BIGINT[] END AS octets
FROM log_entries
WHERE client_ip IS NOT NULL
GROUP BY project_id, client_ip

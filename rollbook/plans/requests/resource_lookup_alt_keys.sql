SELECT request_id, if(count(r.list_pos) > 0, 'found', 'not_found') AS outcome,
       min(r.list_pos) AS list_pos, arg_min(r.name, r.list_pos) AS name
FROM api_requests AS q
LEFT JOIN cloud_resources AS r
    ON r.parent = q.target
   AND (ends_with(r.name, nullif(q.argument, '')) OR r.display_name = nullif(q.display_name, ''))
WHERE verb = 'find'
GROUP BY request_id

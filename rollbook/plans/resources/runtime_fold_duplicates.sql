SELECT name, row_number() OVER (ORDER BY min(list_pos)) AS runtime_no,
       first(state ORDER BY list_pos) AS stage, list(environment ORDER BY list_pos) AS environments
FROM cloud_resources
WHERE kind = 'runtimes'
GROUP BY name

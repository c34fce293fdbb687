SELECT project_id, logged_at::DATE AS day, count(*) AS entries FROM ${logs/entries} GROUP BY ALL

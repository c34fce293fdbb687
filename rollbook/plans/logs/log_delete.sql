SELECT project_id, count(*) AS deleted_entries
FROM ${logs/entries}
WHERE log_name = 'projects/' || project_id || '/logs/apps.example%2Fstdout'
GROUP BY project_id

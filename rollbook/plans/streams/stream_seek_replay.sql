WITH entries AS ${logs/entries}
SELECT 'time' AS seek_kind, entry_id, project_id, received_at FROM entries WHERE received_at >= TIMESTAMP '2024-03-20'
UNION ALL
SELECT 'snapshot', entry_id, project_id, received_at FROM entries
WHERE received_at >= TIMESTAMP '2024-03-25' OR severity = 'ERROR'

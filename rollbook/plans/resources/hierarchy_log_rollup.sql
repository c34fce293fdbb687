SELECT n.name, n.kind, count(DISTINCT a.project) AS projects, count(e.entry_id) AS entries,
       count(*) FILTER (e.severity IN ('ERROR', 'CRITICAL')) AS errors
FROM ${resources/hierarchy_nodes} AS n
LEFT JOIN ${resources/project_ancestors} AS a ON a.ancestor = n.name
LEFT JOIN ${logs/entries} AS e ON 'projects/' || e.project_id = a.project
WHERE n.kind <> 'projects'
GROUP BY ALL

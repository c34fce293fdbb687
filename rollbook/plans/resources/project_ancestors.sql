WITH RECURSIVE nodes AS ${resources/hierarchy_nodes},
walk AS (
    SELECT name AS project, 0 AS depth, name, kind, parent, [name] AS seen FROM nodes WHERE kind = 'projects'
    UNION ALL
    SELECT project, depth + 1, up.name, up.kind, up.parent, list_append(seen, up.name)
    FROM walk JOIN nodes AS up ON up.name = walk.parent
    WHERE NOT list_contains(seen, up.name)
)
SELECT project, depth, name AS ancestor, kind AS ancestor_kind,
       bool_or(kind = 'organizations') OVER (PARTITION BY project) AS rooted
FROM walk

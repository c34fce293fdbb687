WITH RECURSIVE nodes AS (
    SELECT name, parent, labels FROM cloud_resources QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), walk AS (
    SELECT name, 0 AS depth, name AS set_on, parent, [name] AS seen FROM nodes
    UNION ALL
    SELECT walk.name, depth + 1, up.name, up.parent, list_append(seen, up.name)
    FROM walk JOIN nodes AS up ON up.name = walk.parent
    WHERE NOT list_contains(seen, up.name)
), settings AS (
    SELECT name AS set_on, unnest(map_keys(labels)) AS setting, unnest(map_values(labels)) AS effective_value FROM nodes
)
SELECT name, setting, effective_value, set_on, depth
FROM walk JOIN settings USING (set_on)
WHERE effective_value IS NOT NULL
QUALIFY depth = min(depth) OVER (PARTITION BY name, setting)

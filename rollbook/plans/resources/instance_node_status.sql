WITH named AS (
    SELECT *, string_split(name, '/') AS pieces FROM cloud_resources WHERE kind IN ('instances', 'nodes')
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), placed AS (
    SELECT kind, state, pieces[-1] AS group_id,
           if(len(pieces) > 2, array_to_string(pieces[:len(pieces) - 2], '/'), '') AS zone_path
    FROM named
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY kind, zone_path, group_id)
), paired AS (
    SELECT zone_path, group_id,
           CASE WHEN n.kind IS NULL THEN 'Paused'
                WHEN i.state = 'RUNNING' AND n.state = 'RUNNING' THEN 'Running'
                ELSE 'Unknown Status' END AS status
    FROM (SELECT * FROM placed WHERE kind = 'instances') AS i
    LEFT JOIN (SELECT * FROM placed WHERE kind = 'nodes') AS n USING (zone_path, group_id)
)
SELECT *, row_number() OVER (PARTITION BY zone_path ORDER BY group_id || status)::INT AS sort_no FROM paired

WITH listed AS (
    SELECT name, kind,
           CASE WHEN kind = 'certificates' THEN [if(m LIKE '%.', m, m || '.') FOR m IN members IF m <> '']
                WHEN len([t FOR t IN lb_targets IF t.ip_configs IS NULL]) = 0
                THEN flatten([[c.ip_address || ':' || p FOR p IN c.ports IF p IS NOT NULL]
                              FOR c IN flatten([t.ip_configs FOR t IN lb_targets])
                              IF c.ip_address IS NOT NULL AND c.ports IS NOT NULL]) END AS items
    FROM cloud_resources
    WHERE kind IN ('certificateMaps', 'certificates')
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
)
SELECT name, kind, if(len(items) > 0, array_to_string(items, chr(10)), '-') AS served FROM listed

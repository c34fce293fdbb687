SELECT parent[10:] AS project_id, name AS rule_name, number::INT AS priority, firewall.source_range,
       firewall.effect AS action, address // size * size AS lowest, lowest + size - 1 AS highest
FROM (
    SELECT name, parent, firewall,
           CASE WHEN firewall.priority = 'default' THEN 2147483647
                WHEN regexp_full_match(firewall.priority, ' *[+-]?[0-9]+ *') THEN trim(firewall.priority)::DOUBLE
           END AS number,
           if(firewall.source_range = '*', '0.0.0.0/0', firewall.source_range) AS written,
           [try_cast(part AS INT)::BIGINT FOR part IN regexp_split_to_array(written || '/32', '[./]')] AS parts,
           ((parts[1] * 256 + parts[2]) * 256 + parts[3]) * 256 + parts[4] AS address,
           pow(2, 32 - greatest(parts[5], 0))::BIGINT AS size
    FROM cloud_resources
    WHERE kind = 'ingressRules'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
)
WHERE parent LIKE 'projects/%' AND number BETWEEN 1 AND 2147483647
  AND regexp_full_match(written, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}(/[0-9]+)?')
  AND list_max(parts[1:4]) <= 255 AND parts[5] <= 32

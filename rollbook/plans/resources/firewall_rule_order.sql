WITH rules AS (
    SELECT name, parent,
           CASE WHEN firewall.priority = 'default' THEN 2147483647
                WHEN regexp_full_match(firewall.priority, ' *[+-]?[0-9]+ *') THEN trim(firewall.priority)::DOUBLE
           END AS number
    FROM cloud_resources
    WHERE kind = 'ingressRules'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), judged AS (
    SELECT name, parent,
           CASE WHEN number IS NULL THEN 'not_a_number'
                WHEN number BETWEEN 1 AND 2147483647 THEN 'ok'
                ELSE 'out_of_range' END AS verdict,
           CASE WHEN verdict = 'ok' THEN number END::INT AS priority
    FROM rules
)
SELECT *,
       CASE WHEN verdict = 'ok' THEN row_number() OVER (PARTITION BY parent, verdict ORDER BY priority, name) END::INT
           AS eval_order
FROM judged

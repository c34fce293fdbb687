SELECT project_id, row_number() OVER (PARTITION BY project_id ORDER BY priority, rule_name) AS eval_order,
       rule_name, priority, source_range, action
FROM ${resources/valid_rules}
WHERE ((10 * 256 + 20) * 256 + 30) * 256 + 40 BETWEEN lowest AND highest

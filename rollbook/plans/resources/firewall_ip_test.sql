SELECT clients.project_id, client_ip, requests, count(rule_name) OVER client AS matching_rules,
       rule_name, priority, action
FROM ${resources/logged_clients} clients LEFT JOIN ${resources/valid_rules} rules
    ON clients.project_id = rules.project_id
   AND ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] BETWEEN lowest AND highest
WINDOW client AS (PARTITION BY clients.project_id, client_ip)
QUALIFY row_number() OVER (client ORDER BY priority, rule_name) = 1

WITH grouped AS (
    SELECT name, list(r ORDER BY feed, list_pos) AS listed
    FROM cloud_resources AS r
    WHERE kind = 'functions'
    GROUP BY name
), pairs AS (
    SELECT name, len(listed) AS n, CASE WHEN n <= 2 THEN listed[1] END AS a, CASE WHEN n = 2 THEN listed[2] END AS b
    FROM grouped
)
SELECT name,
       CASE n WHEN 1 THEN 'single' WHEN 2 THEN 'decorated' ELSE 'conflict' END AS outcome,
       a.feed AS feed, a.state AS state, a.display_name AS display_name,
       if(b.environment <> '', b.environment, a.environment) AS environment,
       if(b.upgrade_info IS NOT NULL, b.upgrade_info.upgrade_state, a.upgrade_info.upgrade_state) AS upgrade_state
FROM pairs

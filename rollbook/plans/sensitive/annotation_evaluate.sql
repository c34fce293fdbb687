WITH annotations AS (
    SELECT annotation FROM cloud_resources WHERE kind = 'annotations'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), findings AS (
    SELECT DISTINCT *
    FROM (SELECT annotation.store, annotation.record_name, unnest(annotation.findings, max_depth := 2) FROM annotations)
    WHERE COLUMNS(*) IS NOT NULL
), counts AS (
    SELECT info_type,
           count(*) FILTER (g.store IS NOT NULL AND e.store IS NOT NULL) AS true_pos,
           count(*) FILTER (g.store IS NULL) AS false_pos,
           count(*) FILTER (e.store IS NULL) AS false_neg
    FROM (SELECT * FROM findings WHERE store = 'golden') AS g
    FULL JOIN (SELECT * FROM findings WHERE store = 'eval') AS e USING (record_name, info_type, start_pos, end_pos)
    GROUP BY ALL
)
SELECT *,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_score,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_score,
       2 * true_pos / (2 * true_pos + false_pos + false_neg) AS f1_score
FROM counts

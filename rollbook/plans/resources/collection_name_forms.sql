WITH kinds AS (
    SELECT kind, count(DISTINCT name) AS resources,
           CASE WHEN kind LIKE '%cies' THEN replace(kind, 'cies', 'cy')
                WHEN kind LIKE '%xies' THEN replace(kind, 'xies', 'xy')
                WHEN kind LIKE '%ries' THEN replace(kind, 'ries', 'ry')
                WHEN kind LIKE '%xes' THEN replace(kind, 'xes', 'x')
                WHEN kind LIKE '%esses' THEN replace(kind, 'esses', 'ess')
                ELSE regexp_replace(kind, 's$', '') END AS singular
    FROM cloud_resources
    GROUP BY kind
)
SELECT *,
       CASE WHEN regexp_matches(singular, '[sxz]$|[^aeioudgkprt]h$') THEN singular || 'es'
            WHEN regexp_matches(singular, '[crx]y$') THEN singular[:-2] || 'ies'
            ELSE singular || 's' END AS plural,
       lower(coalesce(array_to_string(regexp_extract_all(singular, '[a-zA-Z][^A-Z]*'), ' '), '')) AS words,
       if(regexp_matches(words, '^[aeiou]'), 'an', 'a') AS article,
       upper(regexp_replace(regexp_replace(kind, '(.)([A-Z][a-z0-9]+)', '\1_\2', 'g'),
                            '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS constant_name
FROM kinds

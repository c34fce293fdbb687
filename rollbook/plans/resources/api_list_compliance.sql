WITH collections AS (
    SELECT name, [m FOR m IN methods IF m.is_list][1] AS m FROM cloud_resources WHERE kind = 'apiCollections'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name) AND len(methods) > 0
), flags AS (
    SELECT name, m IS NOT NULL AS has_list,
           if(has_list, m.resource_arg IS TRUE, NULL) AS resource_arg,
           if(has_list, m.flattened IS TRUE, NULL) AS flattened,
           if(has_list, m.pageable IS TRUE, NULL) AS pageable,
           if(has_list, m.page_size IS TRUE, NULL) AS page_size
    FROM collections
)
SELECT name, row_number() OVER (ORDER BY has_list, resource_arg, flattened, pageable, page_size, name) AS row_no,
       * EXCLUDE (name)
FROM flags
WHERE (has_list AND resource_arg AND flattened AND pageable AND page_size) IS NOT TRUE

WITH fetches AS (
    SELECT *, coalesce(status_code = 200 AND html IS NOT NULL, false) AS good FROM listing_pages
), locations AS (
    SELECT location_slug,
           count(*) AS fetches,
           count(*) FILTER (NOT good) AS failed_fetches,
           list_sort(list_distinct(list(CASE WHEN NOT good THEN status_code END))) AS failure_codes,
           list_distinct(list(CASE WHEN good THEN page_no END)) AS retrieved
    FROM fetches
    GROUP BY location_slug
)
SELECT * EXCLUDE (retrieved), [page FOR page IN [1, 2, 3, 4, 5] IF NOT list_contains(retrieved, page)] AS missing_pages
FROM locations

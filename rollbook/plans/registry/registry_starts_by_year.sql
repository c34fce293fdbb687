SELECT year(start_date)::INT AS start_year, count(*) AS businesses
FROM ${registry/wanted_locations}
GROUP BY ALL

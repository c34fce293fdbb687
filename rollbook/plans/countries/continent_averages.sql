SELECT continent, measure, count(value) AS value_count, avg(value) AS average
FROM (
    SELECT continent, unnest(['pop', 'lifeExp', 'gdpPercap']) AS measure, unnest([pop, life_exp, gdp_percap]) AS value
    FROM ${countries/records}
    WHERE year = 2007 AND continent IS NOT NULL
)
GROUP BY ALL

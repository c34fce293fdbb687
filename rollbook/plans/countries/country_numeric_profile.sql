WITH numbers AS (
    SELECT unnest(['year', 'lifeExp', 'pop', 'gdpPercap']) AS field, unnest([year, life_exp, pop, gdp_percap]) AS v
    FROM ${countries/records}
)
SELECT field, count(v) AS non_null, count(numbers.field) - count(v) AS missing, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS minimum,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS maximum
FROM (SELECT unnest(['year', 'lifeExp', 'pop', 'gdpPercap']) AS field) LEFT JOIN numbers USING (field)
GROUP BY field

SELECT field, data_type, non_null, total - non_null AS missing
FROM (
    SELECT unnest(['country', 'continent', 'year', 'life_exp', 'pop', 'gdp_percap']) AS field,
           unnest(['string', 'string', 'int', 'double', 'double', 'double']) AS data_type,
           unnest([count(country), count(continent), count(year), count(life_exp), count(pop), count(gdp_percap)])
               AS non_null,
           count(*) AS total
    FROM ${countries/records}
)

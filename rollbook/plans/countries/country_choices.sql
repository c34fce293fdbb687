SELECT row_number() OVER (ORDER BY min(line_id)) AS choice_no, country, min(line_id) AS first_line_id
FROM ${countries/records}
GROUP BY country

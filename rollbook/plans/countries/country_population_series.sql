SELECT line_id, row_number() OVER (ORDER BY line_id) AS point_no, year, pop
FROM ${countries/records}
WHERE country = 'Ostrevia'

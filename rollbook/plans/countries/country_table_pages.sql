SELECT line_id, i // 6 + 1 AS page_no, (i % 6 + 1)::INT AS slot, country, year
FROM (SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS i FROM ${countries/records})

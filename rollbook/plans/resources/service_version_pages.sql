SELECT service_name, first_index // 50 + 1 AS page_no, version_ids[first_index + 1:first_index + 50] AS version_ids
FROM (SELECT *, unnest(range(0, num_versions, 50)) AS first_index FROM ${resources/service_versions_attach})

SELECT unnest(['csv', 'json', 'parquet']) AS file_format, list_pos, name, display_name, description,
       CASE WHEN cardinality(labels) = 0 THEN ''
            ELSE array_to_string([concat(p.key, '=', p.value) FOR p IN list_sort(map_entries(labels))], ',')
       END AS labels_text
FROM cloud_resources

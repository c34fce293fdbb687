SELECT name, parent,
       CASE WHEN row_number() OVER (PARTITION BY parent ORDER BY create_time DESC NULLS LAST, name) <= 3
                THEN 'keep_newest'
            WHEN labels['env'] = 'prod' THEN 'keep_labelled'
            WHEN create_time < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 'delete'
            ELSE 'keep' END AS outcome
FROM (FROM cloud_resources WHERE kind = 'versions' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name))

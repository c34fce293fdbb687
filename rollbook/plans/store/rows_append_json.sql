SELECT change_seq, db_name,
       doc ->> '$.id' AS id,
       doc ->> '$.status' AS status,
       try_cast(doc ->> '$.parcels' AS BIGINT) AS parcels,
       try_cast(doc ->> '$.weight_kg' AS DECIMAL(38, 18)) AS weight_kg,
       try_cast(doc ->> '$.insured' AS BOOLEAN) AS insured,
       doc ->> '$.address' AS address,
       doc ->> '$.tel' AS tel
FROM ${store/changes} ANTI JOIN ${store/change_schema_conformance} USING (change_seq)
WHERE table_name = 'shipments' AND change_type IN ('SNAPSHOT', 'INSERT')

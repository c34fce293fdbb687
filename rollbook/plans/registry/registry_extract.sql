SELECT record_no,
       doc ->> '$.location_id' AS location_id,
       doc ->> '$.business_name' AS business_name,
       doc ->> '$.street_address' AS street_address,
       doc ->> '$.naic_code' AS naic_code,
       start_date, end_date
FROM ${registry/wanted_locations}

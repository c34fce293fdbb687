WITH locations AS (
    SELECT * FROM cloud_resources WHERE kind = 'locations' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), zones AS (
    SELECT name, generate_subscripts(zones, 1)::INT AS zone_no, unnest(zones) AS z FROM locations
)
SELECT name, zone_no, string_split(name, '/')[-1] AS region, z.zone_id AS zone_id,
       CASE len(string_split(z.zone_id, '-')) WHEN 3 THEN 'zone' WHEN 2 THEN 'region' ELSE 'other' END
           AS location_class,
       CASE WHEN location_class = 'zone' THEN regexp_replace(z.zone_id, '-[^-]*$', '') END AS zone_region,
       coalesce([r.key || if(r.value IN ('BASE', 'EXPANSION'), ' (' || r.value || ')', '')
                 FOR r IN list_sort(map_entries(z.rack_types))], []) AS racks
FROM zones
WHERE z.zone_id IS NOT NULL

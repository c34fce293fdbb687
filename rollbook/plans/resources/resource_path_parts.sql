SELECT name,
       pieces[-1] AS base_name,
       pieces[-2] AS collection,
       coalesce(regexp_extract_all(name, '(?s).*/zones/(.*)', 1)[1],
                regexp_extract_all(name, '(?s).*/regions/(.*)', 1)[1], base_name) AS scoped_suffix,
       regexp_replace(name, '(?s).*/projects/', '') AS project_suffix,
       coalesce(regexp_extract_all(name, '(?s).*/locations/(.*)', 1)[1], base_name) AS location_scope,
       coalesce(array_to_string(pieces[4:], '/'), '') AS tail_path,
       coalesce(regexp_extract_all(name, 'locations/(.*)/.*/', 1)[1], 'N/A-Misformated Value') AS location,
       if(regexp_matches(name, 'projects/[^/]+'), name, 'projects/velmora-prod/' || name) AS full_name,
       regexp_replace(name, '(projects/[-a-z0-9]+/locations/[a-z]+-[a-z]+[0-9])[-a-z0-9]*', '\1') AS regional_name
FROM (SELECT DISTINCT name, string_split(name, '/') AS pieces FROM cloud_resources)

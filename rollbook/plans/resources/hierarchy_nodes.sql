SELECT name, kind, parent FROM cloud_resources WHERE kind IN ('projects', 'folders', 'organizations')
QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)

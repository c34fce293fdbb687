WITH profiles AS (
    SELECT *, string_split(name, '/')[-1] AS profile_id FROM cloud_resources WHERE kind = 'networkProfiles'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
)
SELECT name, 'up' AS direction, profile_id, up_rule.* FROM profiles
UNION ALL
SELECT name, 'down', profile_id, down_rule.* FROM profiles

WITH instances AS (
    SELECT * FROM cloud_resources WHERE kind = 'instances' QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
)
SELECT row_number() OVER (ORDER BY machine.guest_cpus DESC NULLS LAST, machine.memory_mb DESC NULLS LAST, name)::INT
           AS row_no,
       name,
       string_split(name, '/')[-1] AS instance_id,
       string_split(name, '/')[4] AS zone,
       machine.guest_cpus AS cpus,
       (sign(machine.memory_mb) * ((abs(machine.memory_mb) * 100 + 512) // 1024) * 0.01)::DECIMAL(18, 2) AS memory_gb,
       deprecated.state AS deprecated_state
FROM instances
WHERE soft_deleted IS NOT TRUE AND deprecated.state IS DISTINCT FROM 'OBSOLETE'
  AND (state = 'RUNNING' OR machine.guest_cpus >= 4)
QUALIFY row_no <= 100

WITH chains AS (
    SELECT name, content, '-----BEGIN CERTIFICATE-----\n([a-zA-Z0-9+/=]+\r?\n)+-----END CERTIFICATE-----' AS block
    FROM cloud_resources
    WHERE kind = 'certificates'
    QUALIFY list_pos = max(list_pos) OVER (PARTITION BY name)
), split AS (
    SELECT name,
           CASE WHEN regexp_full_match(content, '(' || block || '[[:space:]]*)+')
                THEN regexp_extract_all(content, block) END AS blocks
    FROM chains
)
SELECT name, generate_subscripts(blocks, 1)::INT AS block_no, unnest(blocks) || chr(10) AS pem FROM split
UNION ALL
SELECT name, 0, NULL FROM split WHERE blocks IS NULL

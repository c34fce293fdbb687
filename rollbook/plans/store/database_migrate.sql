WITH source AS (
    SELECT 'region' AS table_name, r_regionkey::BIGINT AS row_id, NULL::INT AS line_no, to_json(region) AS content,
           if(r_regionkey IS NULL, 'r_regionkey', NULL) AS null_column, []::STRUCT(c VARCHAR, t VARCHAR, k BIGINT)[] AS refs
    FROM region
    UNION ALL
    SELECT 'nation', n_nationkey, NULL, to_json(nation),
           CASE WHEN n_nationkey IS NULL THEN 'n_nationkey' WHEN n_regionkey IS NULL THEN 'n_regionkey' END,
           [{c: 'n_regionkey', t: 'region', k: n_regionkey}]
    FROM nation
    UNION ALL
    SELECT 'customer', c_custkey, NULL, to_json(customer),
           CASE WHEN c_custkey IS NULL THEN 'c_custkey' WHEN c_nationkey IS NULL THEN 'c_nationkey' END,
           [{c: 'c_nationkey', t: 'nation', k: c_nationkey}]
    FROM customer
    UNION ALL
    SELECT 'supplier', s_suppkey, NULL, to_json(supplier),
           CASE WHEN s_suppkey IS NULL THEN 's_suppkey' WHEN s_nationkey IS NULL THEN 's_nationkey' END,
           [{c: 's_nationkey', t: 'nation', k: s_nationkey}]
    FROM supplier
    UNION ALL
    SELECT 'part', p_partkey, NULL, to_json(part), if(p_partkey IS NULL, 'p_partkey', NULL), [] FROM part
    UNION ALL
    SELECT 'orders', o_orderkey, NULL, to_json(orders),
           CASE WHEN o_orderkey IS NULL THEN 'o_orderkey' WHEN o_custkey IS NULL THEN 'o_custkey' END,
           [{c: 'o_custkey', t: 'customer', k: o_custkey}]
    FROM orders
    UNION ALL
    SELECT 'lineitem', l_orderkey, l_linenumber, to_json(lineitem),
           CASE WHEN l_orderkey IS NULL THEN 'l_orderkey' WHEN l_partkey IS NULL THEN 'l_partkey'
                WHEN l_suppkey IS NULL THEN 'l_suppkey' WHEN l_linenumber IS NULL THEN 'l_linenumber' END,
           [{c: 'l_orderkey', t: 'orders', k: l_orderkey}, {c: 'l_partkey', t: 'part', k: l_partkey},
            {c: 'l_suppkey', t: 'supplier', k: l_suppkey}]
    FROM lineitem
), keyed AS MATERIALIZED (
    SELECT table_name, row_id, line_no, count(*) AS source_rows, count(DISTINCT content) > 1 AS is_conflict,
           any_value(null_column) AS null_column, any_value(refs) AS refs
    FROM source GROUP BY table_name, row_id, line_no
), links AS (
    SELECT table_name, row_id, line_no, unnest(refs, recursive := true) FROM keyed
), lost AS (
    WITH RECURSIVE spreading(t, k) AS (
        (SELECT t, k FROM links EXCEPT SELECT table_name, row_id FROM keyed WHERE NOT is_conflict AND null_column IS NULL)
        UNION
        SELECT table_name, row_id FROM links JOIN spreading USING (t, k)
    )
    FROM spreading
), orphans AS (
    -- The referring columns of each table are in alphabetical order.
    SELECT table_name, row_id, line_no, min(c) AS orphan_column FROM links JOIN lost USING (t, k) GROUP BY ALL
)
SELECT keyed.table_name, keyed.row_id, keyed.line_no, source_rows,
       CASE WHEN is_conflict THEN 'conflict' WHEN null_column IS NOT NULL THEN 'null_key'
            WHEN orphan_column IS NOT NULL THEN 'orphan' ELSE 'migrated' END AS outcome,
       if(is_conflict, NULL, coalesce(null_column, orphan_column)) AS failed_column
FROM keyed LEFT JOIN orphans
    ON keyed.table_name = orphans.table_name AND keyed.row_id = orphans.row_id
   AND keyed.line_no IS NOT DISTINCT FROM orphans.line_no

WITH matched AS (
    SELECT 'o_custkey' AS child_column, o_custkey AS child_key,
        (SELECT count(*) FROM raw_customer WHERE c_custkey = o_custkey) AS parents
    FROM raw_orders
    UNION ALL
    SELECT 'c_nationkey', c_nationkey, (SELECT count(*) FROM raw_nation WHERE n_nationkey = c_nationkey)
    FROM raw_customer
    UNION ALL
    SELECT 's_nationkey', s_nationkey, (SELECT count(*) FROM raw_nation WHERE n_nationkey = s_nationkey)
    FROM raw_supplier
    UNION ALL
    SELECT 'n_regionkey', n_regionkey, (SELECT count(*) FROM raw_region WHERE r_regionkey = n_regionkey)
    FROM raw_nation
    UNION ALL
    SELECT 'ps_partkey', ps_partkey, (SELECT count(*) FROM raw_part WHERE p_partkey = ps_partkey)
    FROM raw_partsupp
    UNION ALL
    SELECT 'ps_suppkey', ps_suppkey, (SELECT count(*) FROM raw_supplier WHERE s_suppkey = ps_suppkey)
    FROM raw_partsupp
    UNION ALL
    SELECT 'l_partkey', l_partkey, (SELECT count(*) FROM raw_part WHERE p_partkey = l_partkey)
    FROM raw_lineitem
    UNION ALL
    SELECT 'l_suppkey', l_suppkey, (SELECT count(*) FROM raw_supplier WHERE s_suppkey = l_suppkey)
    FROM raw_lineitem
    UNION ALL
    SELECT 'l_orderkey', l_orderkey, (SELECT count(*) FROM raw_orders WHERE o_orderkey = l_orderkey)
    FROM raw_lineitem
)
SELECT
    child_column,
    count(*) AS child_rows,
    count(*) FILTER (child_key IS NULL) AS null_rows,
    count(child_key) FILTER (parents = 0) AS orphan_rows,
    count(DISTINCT child_key) FILTER (parents = 0) AS orphan_keys,
    count(*) FILTER (parents > 1) AS multiplied_rows,
    sum(greatest(parents, 1))::BIGINT AS joined_rows
FROM matched
GROUP BY child_column

WITH held AS (
    SELECT 'l_suppkey' AS column_name, l_suppkey AS key_value FROM raw_lineitem
    UNION ALL SELECT 'l_partkey', l_partkey FROM raw_lineitem
    UNION ALL SELECT 'o_custkey', o_custkey FROM raw_orders
    UNION ALL SELECT 'ps_suppkey', ps_suppkey FROM raw_partsupp
)
SELECT
    column_name,
    key_value,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_rows
FROM held
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
QUALIFY estimated_rows * 200 >= total_rows

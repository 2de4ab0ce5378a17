WITH fingerprints AS (
    SELECT 'raw_lineitem' AS table_name, l_orderkey || '/' || l_linenumber AS row_key, t::VARCHAR AS whole_row
    FROM raw_lineitem t
    UNION ALL SELECT 'raw_orders', o_orderkey::VARCHAR, t::VARCHAR FROM raw_orders t
    UNION ALL SELECT 'raw_customer', c_custkey::VARCHAR, t::VARCHAR FROM raw_customer t
    UNION ALL SELECT 'raw_supplier', s_suppkey::VARCHAR, t::VARCHAR FROM raw_supplier t
    UNION ALL SELECT 'raw_part', p_partkey::VARCHAR, t::VARCHAR FROM raw_part t
    UNION ALL SELECT 'raw_partsupp', ps_partkey || '/' || ps_suppkey, t::VARCHAR FROM raw_partsupp t
), per_key AS (
    SELECT table_name, row_key, count(*) AS n, count(DISTINCT whole_row) AS different FROM fingerprints GROUP BY ALL
)
SELECT
    table_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (row_key IS NULL), 0)::BIGINT AS keyless_rows,
    count(row_key) AS key_count,
    count(row_key) FILTER (n > 1) AS repeated_keys,
    coalesce(sum(n - different) FILTER (row_key IS NOT NULL), 0)::BIGINT AS copy_rows,
    coalesce(sum(different - 1) FILTER (row_key IS NOT NULL), 0)::BIGINT AS superseded_rows,
    coalesce(max(n) FILTER (row_key IS NOT NULL), 0) AS max_rows_per_key
FROM per_key
GROUP BY table_name

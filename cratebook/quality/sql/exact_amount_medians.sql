WITH amounts AS (
    SELECT 'l_extendedprice' AS column_name, list(l_extendedprice) AS amounts FROM raw_lineitem
    UNION ALL SELECT 'l_discount', list(l_discount) FROM raw_lineitem
    UNION ALL SELECT 'o_totalprice', list(o_totalprice) FROM raw_orders
    UNION ALL SELECT 'c_acctbal', list(c_acctbal) FROM raw_customer
    UNION ALL SELECT 's_acctbal', list(s_acctbal) FROM raw_supplier
    UNION ALL SELECT 'p_retailprice', list(p_retailprice) FROM raw_part
    UNION ALL SELECT 'ps_supplycost', list(ps_supplycost) FROM raw_partsupp
), ranked AS (
    SELECT column_name, list_sort(amounts, 'ASC', 'NULLS LAST') AS ascending, coalesce(list_count(amounts), 0) AS n
    FROM amounts
)
SELECT
    column_name,
    n AS value_count,
    ascending[(n + 3) // 4] AS lower_quartile,
    ascending[(n + 1) // 2] AS lower_median,
    ascending[n // 2 + 1] AS upper_median,
    ascending[(3 * n + 3) // 4] AS upper_quartile
FROM ranked

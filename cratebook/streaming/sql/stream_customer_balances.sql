SELECT
    r_name,
    n_name,
    c_mktsegment,
    count(*) AS customers,
    sum(c_acctbal::DECIMAL(18, 2))::DOUBLE AS sum_acctbal,
    min(c_acctbal) AS min_acctbal,
    max(c_acctbal) AS max_acctbal
FROM current_customers
LEFT JOIN raw_nation ON n_nationkey = c_nationkey
LEFT JOIN raw_region ON r_regionkey = n_regionkey
GROUP BY ALL

SELECT
    r_name AS "R_NAME",
    n_name AS "N_NAME",
    c_mktsegment AS "C_MKTSEGMENT",
    count(DISTINCT c_custkey) AS unique_customers_count,
    avg(c_acctbal) AS avg_acctbal,
    quantile_disc(c_acctbal, 0.5) AS mean_acctbal,
    min(c_acctbal) AS min_acctbal,
    max(c_acctbal) AS max_acctbal
FROM raw_customer
LEFT JOIN raw_nation ON n_nationkey = c_nationkey
LEFT JOIN raw_region ON r_regionkey = n_regionkey
GROUP BY ALL

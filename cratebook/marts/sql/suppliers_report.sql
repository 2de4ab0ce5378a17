SELECT
    r_name AS "R_NAME",
    n_name AS "N_NAME",
    count(DISTINCT s_suppkey) AS unique_supplers_count,
    avg(s_acctbal) AS avg_acctbal,
    quantile_disc(s_acctbal, 0.5) AS mean_acctbal,
    min(s_acctbal) AS min_acctbal,
    max(s_acctbal) AS max_acctbal
FROM raw_supplier
LEFT JOIN raw_nation ON n_nationkey = s_nationkey
LEFT JOIN raw_region ON r_regionkey = n_regionkey
GROUP BY ALL

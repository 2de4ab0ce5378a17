SELECT
    n_name AS "N_NAME",
    p_type AS "P_TYPE",
    p_container AS "P_CONTAINER",
    count(DISTINCT p_partkey) AS parts_count,
    avg(p_retailprice) AS avg_retailprice,
    sum(p_size)::BIGINT AS "size",
    quantile_disc(p_retailprice, 0.5) AS mean_retailprice,
    min(p_retailprice) AS min_retailprice,
    max(p_retailprice) AS max_retailprice,
    avg(ps_supplycost) AS avg_supplycost,
    quantile_disc(ps_supplycost, 0.5) AS mean_supplycost,
    min(ps_supplycost) AS min_supplycost,
    max(ps_supplycost) AS max_supplycost
FROM raw_partsupp
LEFT JOIN raw_part ON p_partkey = ps_partkey
LEFT JOIN raw_supplier ON s_suppkey = ps_suppkey
LEFT JOIN raw_nation ON n_nationkey = s_nationkey
GROUP BY ALL

SELECT ps_partkey, ps_suppkey, ps_supplycost, n_name, p_type, p_container, count(*) AS times_counted
FROM (SELECT *, row_number() OVER () AS offer_row FROM raw_partsupp)
LEFT JOIN raw_part ON p_partkey = ps_partkey
LEFT JOIN raw_supplier ON s_suppkey = ps_suppkey
LEFT JOIN raw_nation ON n_nationkey = s_nationkey
GROUP BY offer_row, ps_partkey, ps_suppkey, ps_supplycost, n_name, p_type, p_container

SELECT
    CASE grouping(r_name, n_name, order_year)
        WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    r_name,
    n_name,
    order_year,
    count(*) AS orders_count,
    count(DISTINCT o_custkey) AS buyers,
    sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS revenue
FROM (SELECT *, year(o_orderdate)::INTEGER AS order_year FROM current_orders)
LEFT JOIN current_customers ON c_custkey = o_custkey
LEFT JOIN raw_nation ON n_nationkey = c_nationkey
LEFT JOIN raw_region ON r_regionkey = n_regionkey
GROUP BY ROLLUP (r_name, n_name, order_year)

SELECT
    selling.n_name AS supplier_nation,
    buying.n_name AS customer_nation,
    year(l_shipdate)::INTEGER AS ship_year,
    count(*) AS line_count,
    count(DISTINCT l_orderkey) AS orders_count,
    sum((coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)))::DECIMAL(18, 4))::DOUBLE AS net_revenue,
    avg(l_receiptdate - l_shipdate) AS mean_delivery_days
FROM current_lines
LEFT JOIN current_suppliers ON s_suppkey = l_suppkey
LEFT JOIN raw_nation selling ON selling.n_nationkey = s_nationkey
LEFT JOIN current_orders ON o_orderkey = l_orderkey
LEFT JOIN current_customers ON c_custkey = o_custkey
LEFT JOIN raw_nation buying ON buying.n_nationkey = c_nationkey
WHERE l_shipdate IS NOT NULL
GROUP BY ALL

SELECT o_orderkey, o_custkey, o_totalprice, c_nationkey, c_mktsegment, count(*) AS times_counted
FROM (SELECT *, row_number() OVER () AS order_row FROM raw_orders)
LEFT JOIN raw_customer ON c_custkey = o_custkey
GROUP BY order_row, o_orderkey, o_custkey, o_totalprice, c_nationkey, c_mktsegment

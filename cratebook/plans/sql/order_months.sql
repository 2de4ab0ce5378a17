SELECT o_orderkey, o_orderdate, strftime(o_orderdate, '%Y-%m') AS o_month
FROM raw_orders

SELECT
    o_orderpriority,
    count(*) AS order_rows,
    count(o_custkey) AS with_customer,
    count(o_totalprice) AS with_price,
    count(o_orderdate) AS with_date
FROM raw_orders
GROUP BY o_orderpriority

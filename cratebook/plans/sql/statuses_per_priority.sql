SELECT
    o_orderpriority,
    count(*) AS order_rows,
    count(*) FILTER (o_orderstatus = 'F') AS f_order_status,
    count(*) FILTER (o_orderstatus = 'O') AS o_order_status,
    count(*) FILTER (o_orderstatus = 'P') AS p_order_status
FROM raw_orders
GROUP BY o_orderpriority

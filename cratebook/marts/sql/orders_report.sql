SELECT
    strftime(o_orderdate, '%Y-%m') AS "O_MONTH",
    n_name AS "N_NAME",
    o_orderpriority AS "O_ORDERPRIORITY",
    count(*) AS orders_count,
    avg(o_totalprice) AS avg_order_price,
    sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS sum_order_price,
    min(o_totalprice) AS min_order_price,
    max(o_totalprice) AS max_order_price,
    count(*) FILTER (o_orderstatus = 'F') AS f_order_status,
    count(*) FILTER (o_orderstatus = 'O') AS o_order_status,
    count(*) FILTER (o_orderstatus = 'P') AS p_order_status
FROM raw_orders
LEFT JOIN raw_customer ON c_custkey = o_custkey
LEFT JOIN raw_nation ON n_nationkey = c_nationkey
GROUP BY ALL

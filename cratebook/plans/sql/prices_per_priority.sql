SELECT
    o_orderpriority,
    sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS sum_order_price,
    avg(o_totalprice) AS avg_order_price,
    min(o_totalprice) AS min_order_price,
    max(o_totalprice) AS max_order_price
FROM raw_orders
GROUP BY o_orderpriority

WITH orders AS (
    SELECT
        o_orderdate,
        o_orderpriority,
        count(l_receiptdate) = count(*) AS complete,
        count(*) FILTER (l_receiptdate > l_commitdate) = 0 AS punctual,
        max(l_receiptdate) - o_orderdate AS days
    FROM current_orders
    LEFT JOIN current_lines ON l_orderkey = o_orderkey
    GROUP BY o_orderkey, o_orderdate, o_orderpriority
)
SELECT
    strftime(o_orderdate, '%Y-%m') AS o_month,
    o_orderpriority,
    count(*) AS orders_count,
    count(*) FILTER (complete) AS complete_orders,
    count(*) FILTER (complete AND punctual) AS on_time_orders,
    avg(days) FILTER (complete) AS mean_days_to_complete
FROM orders
GROUP BY ALL

WITH owned AS (
    SELECT
        c_custkey,
        'customer' AS kind,
        len([v FOR v IN [c_name, c_address, c_phone, c_comment] IF v IS NOT NULL]) AS filled
    FROM raw_customer
    UNION ALL
    SELECT owner.o_custkey, 'order', (raw_orders.o_comment IS NOT NULL)::INTEGER
    FROM raw_orders JOIN current_orders AS owner USING (o_orderkey)
    UNION ALL
    SELECT o_custkey, 'line', (l_comment IS NOT NULL)::INTEGER
    FROM raw_lineitem JOIN current_orders ON o_orderkey = l_orderkey
), customers AS (
    SELECT
        c_custkey,
        c_loaded_at < '2023-01-01' AND NOT EXISTS (
            FROM current_orders WHERE o_custkey = c_custkey AND (o_orderdate IS NULL OR o_orderdate >= '2023-01-01')
        ) AS erased
    FROM current_customers
)
SELECT
    c_custkey,
    erased,
    count(*) FILTER (kind = 'customer') AS customer_rows,
    count(*) FILTER (kind = 'order') AS order_rows,
    count(*) FILTER (kind = 'line') AS line_rows,
    sum(if(erased, filled, 0))::BIGINT AS values_cleared,
    sum(if(erased, 0, filled))::BIGINT AS values_left
FROM customers
JOIN owned USING (c_custkey)
GROUP BY c_custkey, erased

WITH placed AS (
    SELECT o_orderdate, o_totalprice, c_nationkey,
        nullif(upper(trim(o_orderpriority, ' ')), '') AS priority, upper(trim(o_orderstatus, ' ')) AS status
    FROM current_orders
    LEFT JOIN raw_customer ON c_custkey = o_custkey
    QUALIFY row_number() OVER (
        PARTITION BY o_orderkey
        ORDER BY CASE WHEN c_loaded_at::DATE <= o_orderdate THEN c_loaded_at END DESC NULLS LAST, c_loaded_at
    ) = 1
)
SELECT
    strftime(o_orderdate, '%Y-%m') AS o_month,
    n_name,
    priority AS o_orderpriority,
    count(*) AS orders_count,
    sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS sum_order_price,
    count(*) FILTER (status = 'F') AS f_order_status,
    count(*) FILTER (status = 'O') AS o_order_status,
    count(*) FILTER (status = 'P') AS p_order_status
FROM placed
LEFT JOIN raw_nation ON n_nationkey = c_nationkey
GROUP BY ALL

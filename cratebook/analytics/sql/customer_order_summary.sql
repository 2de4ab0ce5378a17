WITH orders AS (
    SELECT *, o_totalprice::DECIMAL(18, 2) AS price,
        o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS gap
    FROM current_orders
)
SELECT
    c_custkey,
    c_acctbal,
    count(o_orderkey) AS orders_count,
    coalesce(sum(price), 0)::DOUBLE AS spend,
    coalesce(sum(price) FILTER (o_orderstatus IN ('O', 'P')), 0)::DOUBLE AS open_value,
    min(o_orderdate) AS first_order,
    max(o_orderdate) AS last_order,
    ((SELECT max(o_orderdate) FROM current_orders) - max(o_orderdate))::INTEGER AS days_idle,
    max(nullif(gap, 0))::INTEGER AS longest_gap_days
FROM current_customers
LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_acctbal

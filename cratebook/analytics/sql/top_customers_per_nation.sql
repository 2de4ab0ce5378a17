WITH yearly AS (
    SELECT n_name, year(o_orderdate)::INTEGER AS order_year, c_custkey, c_name,
        count(*) AS orders_count, sum(o_totalprice::DECIMAL(18, 2)) AS amount
    FROM current_orders
    JOIN current_customers ON c_custkey = o_custkey
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
    GROUP BY ALL
)
SELECT
    n_name,
    order_year,
    (row_number() OVER (PARTITION BY n_name, order_year ORDER BY amount DESC, c_custkey))::INTEGER AS "position",
    c_custkey,
    c_name,
    orders_count,
    amount::DOUBLE AS revenue,
    amount / nullif(sum(amount) OVER (PARTITION BY n_name, order_year), 0) AS revenue_share
FROM yearly
QUALIFY "position" <= 10

WITH old_mart AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS o_month, n_name, o_orderpriority,
        count(*) AS old_count, sum(o_totalprice::DECIMAL(18, 2)) AS old_sum
    FROM raw_orders
    LEFT JOIN raw_customer ON c_custkey = o_custkey AND c_loaded_at < TIMESTAMP '2024-07-01'
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    WHERE o_loaded_at < TIMESTAMP '2024-07-01'
    GROUP BY ALL
), new_mart AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS o_month, n_name, o_orderpriority,
        count(*) AS new_count, sum(o_totalprice::DECIMAL(18, 2)) AS new_sum
    FROM raw_orders
    LEFT JOIN raw_customer ON c_custkey = o_custkey
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    GROUP BY ALL
)
SELECT
    coalesce(o.o_month, n.o_month) AS o_month,
    coalesce(o.n_name, n.n_name) AS n_name,
    coalesce(o.o_orderpriority, n.o_orderpriority) AS o_orderpriority,
    CASE WHEN old_count IS NULL THEN 'added' WHEN new_count IS NULL THEN 'removed' ELSE 'changed' END AS change,
    old_count,
    new_count,
    old_sum::DOUBLE AS old_sum,
    new_sum::DOUBLE AS new_sum
FROM old_mart o
FULL JOIN new_mart n
    ON o.o_month IS NOT DISTINCT FROM n.o_month
    AND o.n_name IS NOT DISTINCT FROM n.n_name
    AND o.o_orderpriority IS NOT DISTINCT FROM n.o_orderpriority
WHERE coalesce(o.o_month, n.o_month, '') < '2024-07'
    AND (old_count IS DISTINCT FROM new_count OR old_sum IS DISTINCT FROM new_sum)

WITH queued AS (
    SELECT
        l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity,
        l_quantity::DECIMAL(18, 2) AS wanted,
        coalesce(ps_availqty, 0) + wanted - sum(wanted) OVER (
            PARTITION BY l_partkey, l_suppkey ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber
        ) AS stock_left
    FROM current_lines
    LEFT JOIN current_orders ON o_orderkey = l_orderkey
    LEFT JOIN current_offers ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
    WHERE l_shipdate IS NULL AND l_receiptdate IS NULL AND l_quantity > 0
)
SELECT
    * EXCLUDE (wanted, stock_left),
    greatest(least(wanted, stock_left), 0)::DOUBLE AS allocated,
    (wanted - greatest(least(wanted, stock_left), 0))::DOUBLE AS shortfall
FROM queued

WITH counted AS (
    SELECT 'current' AS basis, o_orderdate, o_totalprice::DECIMAL(18, 2) AS price FROM current_orders
    UNION ALL
    SELECT 'raw', o_orderdate, o_totalprice::DECIMAL(18, 2) FROM raw_orders
    UNION ALL
    SELECT 'mart', o_orderdate, o_totalprice::DECIMAL(18, 2)
    FROM raw_orders LEFT JOIN raw_customer ON c_custkey = o_custkey
)
SELECT
    strftime(o_orderdate, '%Y-%m') AS o_month,
    count(*) FILTER (basis = 'current') AS current_count,
    coalesce(sum(price) FILTER (basis = 'current'), 0)::DOUBLE AS current_amount,
    count(*) FILTER (basis = 'raw') AS raw_count,
    coalesce(sum(price) FILTER (basis = 'raw'), 0)::DOUBLE AS raw_amount,
    count(*) FILTER (basis = 'mart') AS mart_count,
    coalesce(sum(price) FILTER (basis = 'mart'), 0)::DOUBLE AS mart_amount
FROM counted
GROUP BY ALL

WITH first_rows AS (
    SELECT o_orderdate, (o_loaded_at::DATE - o_orderdate)::INTEGER AS lag
    FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at) = 1
)
SELECT
    strftime(o_orderdate, '%Y-%m') AS o_month,
    count(*) AS orders_count,
    list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag,
    avg((lag <= 30)::INTEGER) AS share_within_30,
    avg((lag <= 90)::INTEGER) AS share_within_90
FROM first_rows
WHERE o_orderdate IS NOT NULL
GROUP BY o_month

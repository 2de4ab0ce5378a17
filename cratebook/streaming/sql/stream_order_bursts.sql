WITH events AS (
    SELECT *, o_orderdate - lag(o_orderdate) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) > 3 AS after_gap
    FROM (SELECT DISTINCT o_custkey, o_orderkey, o_orderdate FROM raw_orders)
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
)
SELECT o_custkey, min(o_orderdate) AS first_day, max(o_orderdate) AS last_day, count(*) AS orders_count
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY o_custkey ORDER BY o_orderdate) AS burst FROM events)
GROUP BY o_custkey, burst

WITH orders AS (
    SELECT *, date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey)) AS cohort
    FROM current_orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT o_custkey) AS cohort_size FROM orders GROUP BY cohort
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, o_orderdate)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT o_custkey) AS active_customers,
    count(DISTINCT o_custkey) / cohort_size AS retention,
    coalesce(sum(o_totalprice::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM orders
JOIN cohorts USING (cohort)
GROUP BY cohort_month, months_since, cohort_size

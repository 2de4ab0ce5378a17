WITH monthly AS (
    SELECT n_name, date_trunc('month', o_orderdate)::DATE AS month,
        count(*) AS orders, sum(o_totalprice::DECIMAL(18, 2)) AS amount
    FROM current_orders
    LEFT JOIN current_customers ON c_custkey = o_custkey
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT n_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS shown
    FROM monthly
    GROUP BY n_name
), looking_back AS (
    SELECT calendar.n_name, shown, orders, amount, date_diff('month', month, shown) AS age
    FROM calendar
    JOIN monthly ON monthly.n_name IS NOT DISTINCT FROM calendar.n_name AND month <= shown
)
SELECT
    n_name,
    strftime(shown, '%Y-%m') AS o_month,
    coalesce(sum(orders) FILTER (age = 0), 0)::BIGINT AS orders_count,
    coalesce(sum(amount) FILTER (age = 0), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (age < 3), 0)::DOUBLE AS revenue_3_months,
    coalesce(sum(amount) FILTER (age < month(shown)), 0)::DOUBLE AS revenue_year_to_date,
    CASE WHEN max(age) >= 12 THEN coalesce(sum(amount) FILTER (age = 12), 0)::DOUBLE END AS revenue_prior_year
FROM looking_back
GROUP BY n_name, shown

WITH monthly AS (
    SELECT
        ps_partkey,
        ps_suppkey,
        strftime(ps_loaded_at, '%Y-%m') AS load_month,
        arg_max(ps_supplycost, ps_loaded_at) AS cost
    FROM raw_partsupp
    WHERE ps_supplycost > 0
    GROUP BY ALL
), changes AS (
    SELECT *, lag(cost) OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY load_month) AS old_cost FROM monthly
), months AS (
    SELECT
        n_name,
        load_month,
        count(*) FILTER (old_cost IS NULL) AS new_offers,
        count(*) FILTER (cost <> old_cost) AS repriced_offers,
        (sum(new_offers) OVER (PARTITION BY n_name ORDER BY load_month) - new_offers)::BIGINT AS known_offers,
        sum(ln(cost / old_cost)) AS log_change
    FROM changes
    LEFT JOIN current_suppliers ON s_suppkey = ps_suppkey
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    GROUP BY n_name, load_month
)
SELECT
    * EXCLUDE (log_change),
    100 * exp(sum(coalesce(log_change / known_offers, 0)) OVER (PARTITION BY n_name ORDER BY load_month)) AS cost_index
FROM months

WITH loads AS (
    SELECT 'raw_lineitem' AS table_name, l_loaded_at::DATE AS load_day FROM raw_lineitem
    UNION ALL SELECT 'raw_orders', o_loaded_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_customer', c_loaded_at::DATE FROM raw_customer
    UNION ALL SELECT 'raw_supplier', s_loaded_at::DATE FROM raw_supplier
    UNION ALL SELECT 'raw_part', p_loaded_at::DATE FROM raw_part
    UNION ALL SELECT 'raw_partsupp', ps_loaded_at::DATE FROM raw_partsupp
), calendar AS (
    SELECT
        table_name,
        unnest(generate_series(min(load_day), (SELECT max(load_day) FROM loads), INTERVAL 1 DAY))::DATE AS load_day
    FROM loads
    GROUP BY table_name
), daily AS (
    SELECT
        table_name,
        load_day,
        count(*) AS loaded_rows,
        load_day - lag(load_day) OVER (PARTITION BY table_name ORDER BY load_day) AS pause
    FROM loads
    GROUP BY table_name, load_day
), compared AS (
    SELECT
        table_name,
        load_day,
        coalesce(loaded_rows, 0) AS loaded_rows,
        if(daily.loaded_rows IS NOT NULL OR usual_pause = 1, usual_load, 0) AS usual_rows
    FROM calendar
    LEFT JOIN daily USING (table_name, load_day), LATERAL (
        SELECT quantile_disc(earlier_rows, 0.5) AS usual_load, quantile_disc(earlier_pause, 0.5) AS usual_pause
        FROM (
            SELECT earlier.loaded_rows AS earlier_rows, earlier.pause AS earlier_pause
            FROM daily AS earlier
            WHERE earlier.table_name = calendar.table_name AND earlier.load_day < calendar.load_day
            ORDER BY earlier.load_day DESC
            LIMIT 28
        )
    )
)
SELECT
    *,
    CASE
        WHEN usual_rows IS NULL OR (loaded_rows - usual_rows) ** 2 <= 16 * greatest(usual_rows, 1) THEN 'ok'
        WHEN loaded_rows = 0 THEN 'missing'
        WHEN loaded_rows * 1.75 < usual_rows THEN 'low'
        WHEN loaded_rows > usual_rows * 1.75 THEN 'high'
        ELSE 'ok'
    END AS finding
FROM compared

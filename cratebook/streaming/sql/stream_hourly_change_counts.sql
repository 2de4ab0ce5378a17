SELECT
    date_trunc('hour', ch_changed_at) AS hour_start,
    count(*) FILTER (NOT late AND ch_op = 'I') AS inserts,
    count(*) FILTER (NOT late AND ch_op = 'U') AS updates,
    count(*) FILTER (NOT late AND ch_op = 'D') AS deletes,
    count(DISTINCT ch_orderkey) FILTER (NOT late) AS orders_touched,
    count(*) FILTER (late) AS late_changes
FROM (SELECT DISTINCT *, ch_loaded_at > ch_changed_at + INTERVAL 24 HOUR AS late FROM raw_order_changes)
GROUP BY ALL

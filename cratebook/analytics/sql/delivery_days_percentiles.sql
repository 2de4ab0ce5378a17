WITH modes AS (
    SELECT
        nullif(upper(trim(l_shipmode, ' ')), '') AS ship_mode,
        year(l_shipdate)::INTEGER AS ship_year,
        count(*) AS line_count,
        list_sort(list((l_receiptdate - l_shipdate)::INTEGER)) AS days
    FROM current_lines
    WHERE l_receiptdate >= l_shipdate
    GROUP BY ALL
)
SELECT
    ship_mode,
    ship_year,
    line_count,
    list_avg(days) AS mean_days,
    days[(50 * line_count + 99) // 100] AS p50_days,
    days[(90 * line_count + 99) // 100] AS p90_days,
    days[(99 * line_count + 99) // 100] AS p99_days,
    days[-1] AS max_days
FROM modes

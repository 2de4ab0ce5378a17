WITH lines AS (
    SELECT *, (l_receiptdate <= l_commitdate)::INTEGER AS on_time,
        avg((l_receiptdate <= l_commitdate)::INTEGER) OVER (PARTITION BY n_name) AS nation_rate
    FROM current_suppliers
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    LEFT JOIN current_lines ON l_suppkey = s_suppkey
)
SELECT
    s_suppkey,
    n_name,
    count(l_orderkey) AS line_count,
    count(l_receiptdate) AS received_lines,
    avg(l_receiptdate - l_shipdate) AS mean_delivery_days,
    avg(on_time) AS on_time_rate,
    avg((l_returnflag IS NOT DISTINCT FROM 'R')::INTEGER) FILTER (l_receiptdate IS NOT NULL) AS return_rate,
    max(nation_rate) AS nation_on_time_rate
FROM lines
GROUP BY s_suppkey, n_name

WITH grouped AS (
    SELECT
        CASE grouping(p_type) WHEN 0 THEN 'type' ELSE 'total' END AS level,
        p_type,
        count(*) AS value_count,
        list_sort(list(l_extendedprice)) AS prices
    FROM raw_lineitem
    LEFT JOIN current_parts ON p_partkey = l_partkey
    WHERE l_extendedprice IS NOT NULL
    GROUP BY ROLLUP (p_type)
)
SELECT
    level,
    p_type,
    value_count,
    prices[1] AS min_value,
    prices[(50 * value_count + 99) // 100] AS p50,
    prices[(90 * value_count + 99) // 100] AS p90,
    prices[(99 * value_count + 99) // 100] AS p99,
    prices[-1] AS max_value
FROM grouped

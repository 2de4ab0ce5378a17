WITH costed AS (
    SELECT
        l_suppkey,
        l_shipdate,
        (l_extendedprice * (1 - coalesce(l_discount, 0)))::DECIMAL(18, 4) AS net,
        (l_quantity * ps_supplycost)::DECIMAL(18, 4) AS cost
    FROM current_lines
    LEFT JOIN raw_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey AND ps_loaded_at::DATE <= l_shipdate
    WHERE l_shipdate IS NOT NULL AND l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY ps_loaded_at DESC) = 1
)
SELECT
    n_name,
    year(l_shipdate)::INTEGER AS ship_year,
    count(cost) AS costed_lines,
    count(*) - count(cost) AS uncosted_lines,
    coalesce(sum(net) FILTER (cost IS NOT NULL), 0)::DOUBLE AS net_revenue,
    coalesce(sum(cost), 0)::DOUBLE AS supply_cost,
    coalesce(sum(net - cost), 0)::DOUBLE AS margin
FROM costed
LEFT JOIN current_suppliers ON s_suppkey = l_suppkey
LEFT JOIN raw_nation ON n_nationkey = s_nationkey
GROUP BY ALL

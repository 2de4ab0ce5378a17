WITH lines AS (
    SELECT
        l_orderkey,
        count(*) AS line_count,
        sum(
            l_extendedprice::DECIMAL(20, 2)
            * (1 - coalesce(l_discount, 0))::DECIMAL(8, 2)
            * (1 + coalesce(l_tax, 0))::DECIMAL(8, 2)
        ) AS total,
        CASE count(*) FILTER (l_linestatus = 'F') WHEN count(*) THEN 'F' WHEN 0 THEN 'O' ELSE 'P' END AS status
    FROM current_lines
    GROUP BY l_orderkey
)
SELECT
    coalesce(o_orderkey, l_orderkey) AS orderkey,
    coalesce(line_count, 0) AS line_count,
    o_totalprice AS header_total,
    total::DOUBLE AS line_total,
    CASE
        WHEN o_orderkey IS NULL THEN 'no_header'
        WHEN l_orderkey IS NULL THEN 'no_lines'
        WHEN o_totalprice IS NULL OR total IS NULL THEN 'unpriced'
        WHEN abs(o_totalprice::DECIMAL(20, 2) - total) > 0.01 THEN 'total'
        WHEN o_orderstatus IS DISTINCT FROM status THEN 'status'
        ELSE 'ok'
    END AS finding
FROM current_orders
FULL JOIN lines ON l_orderkey = o_orderkey

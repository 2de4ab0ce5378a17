SELECT l_orderkey, count(l_orderkey) AS line_rows, sum(l_extendedprice::DECIMAL(18, 2))::DOUBLE AS sum_extendprice
FROM raw_lineitem
GROUP BY l_orderkey
ORDER BY l_orderkey NULLS FIRST

SELECT l_orderkey, quantile_disc(l_discount, 0.5) AS median_discount
FROM raw_lineitem
GROUP BY l_orderkey

SELECT l_orderkey, avg(l_receiptdate - l_shipdate) AS delivery_days
FROM raw_lineitem
GROUP BY l_orderkey

SELECT c_mktsegment, count(*) AS customer_rows, count(DISTINCT c_custkey) AS customers
FROM raw_customer
GROUP BY c_mktsegment

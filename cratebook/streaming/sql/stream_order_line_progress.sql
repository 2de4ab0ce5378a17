SELECT
    l_orderkey,
    count(*) AS line_count,
    count(l_shipdate) AS shipped_lines,
    count(l_receiptdate) AS received_lines,
    count(*) FILTER (l_returnflag = 'R') AS returned_lines,
    sum(l_extendedprice::DECIMAL(18, 2))::DOUBLE AS sum_extendprice,
    avg(l_receiptdate - l_shipdate) AS delivery_days
FROM current_lines
GROUP BY l_orderkey

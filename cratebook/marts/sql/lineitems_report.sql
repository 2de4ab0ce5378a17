SELECT
    l_orderkey AS "L_ORDERKEY",
    count(l_orderkey) AS "count",
    sum(l_extendedprice::DECIMAL(18, 2))::DOUBLE AS sum_extendprice,
    quantile_disc(l_discount, 0.5) AS mean_discount,
    avg(l_tax) AS mean_tax,
    avg(l_receiptdate - l_shipdate) AS delivery_days,
    count(*) FILTER (l_returnflag = 'A') AS "A_return_flags",
    count(*) FILTER (l_returnflag = 'R') AS "R_return_flags",
    count(*) FILTER (l_returnflag = 'N') AS "N_return_flags"
FROM raw_lineitem
GROUP BY l_orderkey

SELECT
    l_orderkey, l_linenumber, l_loaded_at, l_partkey, l_suppkey, l_extendedprice, l_returnflag, l_receiptdate,
    strftime(l_loaded_at, '%Y-%m') AS load_month
FROM (SELECT DISTINCT * FROM raw_lineitem)

SELECT
    l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_returnflag,
    l_shipdate, l_receiptdate, l_loaded_at, strftime(l_shipdate, '%Y-%m') AS ship_month, source_rows
FROM current_lines
JOIN (SELECT l_orderkey, l_linenumber, count(*) AS source_rows FROM raw_lineitem GROUP BY ALL)
    USING (l_orderkey, l_linenumber)

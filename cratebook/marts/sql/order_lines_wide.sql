SELECT
    l_orderkey,
    l_linenumber,
    strftime(o_orderdate, '%Y-%m') AS o_month,
    o_orderpriority,
    o_custkey,
    c_mktsegment,
    buying.n_name AS customer_nation,
    r_name AS customer_region,
    l_suppkey,
    selling.n_name AS supplier_nation,
    l_partkey,
    p_type,
    p_container,
    coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)) AS net_amount,
    (l_receiptdate - l_shipdate)::INTEGER AS delivery_days
FROM current_lines
LEFT JOIN current_orders ON o_orderkey = l_orderkey
LEFT JOIN current_customers ON c_custkey = o_custkey
LEFT JOIN raw_nation buying ON buying.n_nationkey = c_nationkey
LEFT JOIN raw_region ON r_regionkey = buying.n_regionkey
LEFT JOIN current_suppliers ON s_suppkey = l_suppkey
LEFT JOIN raw_nation selling ON selling.n_nationkey = s_nationkey
LEFT JOIN current_parts ON p_partkey = l_partkey

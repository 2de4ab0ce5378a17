SELECT
    l_orderkey,
    l_linenumber,
    l_loaded_at,
    concat_ws(
        ',',
        CASE WHEN o_orderkey IS NULL THEN 'order' END,
        CASE WHEN (l_quantity > 0) IS NOT TRUE THEN 'quantity' END,
        CASE WHEN (l_extendedprice > 0) IS NOT TRUE THEN 'price' END,
        CASE WHEN l_discount NOT BETWEEN 0 AND 1 OR l_tax NOT BETWEEN 0 AND 1 THEN 'rate' END,
        CASE WHEN l_receiptdate IS NOT NULL AND (l_shipdate <= l_receiptdate) IS NOT TRUE THEN 'dates' END,
        CASE WHEN (l_returnflag IN ('A', 'R', 'N')) IS NOT TRUE THEN 'flag' END
    ) AS reasons
FROM raw_lineitem
LEFT JOIN current_orders ON o_orderkey = l_orderkey
WHERE reasons <> ''

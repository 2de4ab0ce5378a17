SELECT
    o_orderkey,
    o_orderdate,
    count(DISTINCT l_linenumber) AS shipped_lines,
    min(l_shipdate) AS first_shipdate,
    CASE
        WHEN count(l_linenumber) > 0 THEN 'shipped'
        WHEN (SELECT max(l_shipdate) FROM raw_lineitem) - o_orderdate > 30 THEN 'overdue'
        ELSE 'waiting'
    END AS state
FROM (SELECT DISTINCT o_orderkey, o_orderdate FROM raw_orders WHERE o_orderdate IS NOT NULL)
LEFT JOIN raw_lineitem ON l_orderkey = o_orderkey AND l_shipdate BETWEEN o_orderdate AND o_orderdate + 30
GROUP BY o_orderkey, o_orderdate

WITH deciding AS (
    SELECT * FROM raw_order_changes QUALIFY row_number() OVER (PARTITION BY ch_orderkey ORDER BY ch_seq DESC) = 1
)
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, 'kept' AS origin
FROM current_orders
WHERE o_orderkey NOT IN (SELECT ch_orderkey FROM deciding)
UNION ALL
SELECT ch_orderkey, ch_custkey, ch_orderstatus, ch_totalprice, ch_orderdate, ch_orderpriority,
    CASE WHEN ch_orderkey IN (SELECT o_orderkey FROM raw_orders) THEN 'updated' ELSE 'inserted' END
FROM deciding
WHERE ch_op <> 'D'

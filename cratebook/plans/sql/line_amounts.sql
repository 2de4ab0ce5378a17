SELECT
    l_orderkey,
    l_linenumber,
    l_extendedprice AS gross_amount,
    coalesce(l_extendedprice, 0) * (1 - coalesce(l_discount, 0)) AS net_amount
FROM raw_lineitem

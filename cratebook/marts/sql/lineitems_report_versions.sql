SELECT
    1 AS served_version,
    '1' AS readable_versions,
    count(DISTINCT [l_orderkey]) AS row_count,
    count(l_orderkey) AS count_total,
    coalesce(sum(l_extendedprice::DECIMAL(18, 2)), 0)::DOUBLE AS amount_total
FROM raw_lineitem

SELECT
    l_shipdate - days_back::INTEGER AS window_start,
    l_shipmode,
    count(*) AS row_count,
    sum(l_quantity::DECIMAL(18, 2))::DOUBLE AS quantity,
    sum(l_extendedprice::DECIMAL(18, 2))::DOUBLE AS gross_value,
    count(*) FILTER (l_returnflag = 'R') AS returned_rows
FROM (SELECT *, unnest(range(7)) AS days_back FROM raw_lineitem WHERE l_shipdate IS NOT NULL)
GROUP BY ALL

SELECT
    p_type,
    p_container,
    count(*) AS received_lines,
    count(*) FILTER (l_returnflag = 'R') AS returned_lines,
    returned_lines / received_lines AS return_rate,
    count(DISTINCT l_partkey) FILTER (l_returnflag = 'R') AS returned_products,
    coalesce(
        sum((l_extendedprice * (1 - coalesce(l_discount, 0)))::DECIMAL(18, 4)) FILTER (l_returnflag = 'R'), 0
    )::DOUBLE AS returned_value
FROM current_lines
LEFT JOIN current_parts ON p_partkey = l_partkey
WHERE l_receiptdate IS NOT NULL
GROUP BY p_type, p_container

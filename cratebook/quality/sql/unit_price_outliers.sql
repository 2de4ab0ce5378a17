WITH priced AS (
    SELECT l_orderkey, l_linenumber, l_partkey,
        (round(l_extendedprice * 100)::HUGEINT * 1000 // round(l_quantity * 100)::HUGEINT + 5) // 10 AS unit
    FROM current_lines
    WHERE l_partkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice > 0
), products AS (
    SELECT l_partkey, quantile_disc(unit, 0.5) AS usual, count(*) AS product_lines FROM priced GROUP BY l_partkey
)
SELECT l_orderkey, l_linenumber, l_partkey, unit / 100 AS unit_price, usual / 100 AS median_unit_price, product_lines
FROM priced
JOIN products USING (l_partkey)
WHERE product_lines >= 5 AND (unit > 3 * usual OR 3 * unit < usual)

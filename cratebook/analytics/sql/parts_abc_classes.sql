WITH products AS (
    SELECT l_partkey, sum(l_extendedprice::DECIMAL(18, 2)) AS amount
    FROM current_lines
    WHERE l_partkey IS NOT NULL AND l_extendedprice > 0
    GROUP BY l_partkey
), ranked AS (
    SELECT *, row_number() OVER by_value AS place, sum(amount) OVER by_value AS so_far, sum(amount) OVER () AS total
    FROM products
    WINDOW by_value AS (ORDER BY amount DESC, l_partkey)
)
SELECT
    l_partkey,
    amount::DOUBLE AS gross_value,
    place AS "position",
    so_far / total AS cumulative_share,
    CASE WHEN so_far - amount < 0.8 * total THEN 'A' WHEN so_far - amount < 0.95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked

WITH shares AS (
    SELECT p_type, l_suppkey, sum(l_extendedprice::DECIMAL(18, 2)) AS amount,
        amount / sum(amount) OVER (PARTITION BY p_type) AS share
    FROM current_lines
    LEFT JOIN current_parts ON p_partkey = l_partkey
    WHERE l_suppkey IS NOT NULL AND l_extendedprice > 0
    GROUP BY p_type, l_suppkey
)
SELECT
    p_type,
    sum(amount)::DOUBLE AS gross_value,
    count(*) AS suppliers,
    first(l_suppkey ORDER BY amount DESC, l_suppkey) AS top_suppkey,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM shares
GROUP BY p_type

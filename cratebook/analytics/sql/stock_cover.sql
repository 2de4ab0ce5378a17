WITH stock AS (
    SELECT ps_partkey, sum(ps_availqty) AS units FROM current_offers WHERE ps_availqty > 0 GROUP BY ps_partkey
), demand AS (
    SELECT l_partkey, sum(l_quantity::DECIMAL(18, 2)) AS shipped
    FROM current_lines
    WHERE l_quantity > 0 AND (SELECT max(l_shipdate) FROM current_lines) - l_shipdate < 90
    GROUP BY l_partkey
)
SELECT
    p_partkey,
    coalesce(units, 0)::BIGINT AS available,
    coalesce(shipped, 0)::DOUBLE AS shipped_90_days,
    available * 90 / shipped AS cover_days,
    coalesce(available * 90 < shipped * 30, false) AS runs_short
FROM current_parts
LEFT JOIN stock ON ps_partkey = p_partkey
LEFT JOIN demand ON l_partkey = p_partkey

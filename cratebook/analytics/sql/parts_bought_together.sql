WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY l_partkey) AS baskets
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM raw_lineitem)
    WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT
    a.l_partkey AS partkey_a,
    b.l_partkey AS partkey_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT l_orderkey) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY a.l_partkey, b.l_partkey, a.baskets, b.baskets
HAVING count(*) >= 5

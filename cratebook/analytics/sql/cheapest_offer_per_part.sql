WITH usable AS (
    SELECT ps_partkey, list_sort(list({'cost': ps_supplycost, 'supplier': ps_suppkey, 'nation': n_name})) AS offers
    FROM current_offers
    JOIN current_suppliers ON s_suppkey = ps_suppkey
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    WHERE ps_availqty > 0 AND ps_supplycost IS NOT NULL
    GROUP BY ps_partkey
)
SELECT
    p_partkey,
    coalesce(len(offers), 0) AS usable_offers,
    offers[1].supplier AS best_suppkey,
    offers[1].nation AS best_nation,
    offers[1].cost AS best_cost,
    offers[2].cost AS second_cost,
    round(p_retailprice - offers[1].cost, 2) AS retail_margin
FROM current_parts
LEFT JOIN usable ON ps_partkey = p_partkey

WITH figures AS (
    SELECT n_name, count(*) AS orders_count, sum(o_totalprice::DECIMAL(18, 2)) AS revenue
    FROM raw_orders
    LEFT JOIN raw_customer ON c_custkey = o_custkey
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    GROUP BY n_name
    UNION ALL BY NAME
    SELECT n_name, count(DISTINCT c_custkey) AS customers
    FROM raw_customer
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    LEFT JOIN raw_region ON r_regionkey = n_regionkey
    GROUP BY r_name, n_name, c_mktsegment
    UNION ALL BY NAME
    SELECT n_name, count(DISTINCT s_suppkey) AS suppliers
    FROM raw_supplier
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    LEFT JOIN raw_region ON r_regionkey = n_regionkey
    GROUP BY r_name, n_name
    UNION ALL BY NAME
    SELECT n_name, count(DISTINCT p_partkey) AS products
    FROM raw_partsupp
    LEFT JOIN raw_part ON p_partkey = ps_partkey
    LEFT JOIN raw_supplier ON s_suppkey = ps_suppkey
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    GROUP BY n_name, p_type, p_container
), nations AS (
    SELECT
        n_name,
        coalesce(sum(orders_count), 0)::BIGINT AS orders_count,
        coalesce(sum(revenue), 0)::DOUBLE AS revenue,
        coalesce(sum(customers), 0)::BIGINT AS customers,
        coalesce(sum(suppliers), 0)::BIGINT AS suppliers,
        coalesce(sum(products), 0)::BIGINT AS products
    FROM figures
    GROUP BY n_name
)
SELECT *, revenue / (SELECT nullif(sum(revenue), 0) FROM figures) AS revenue_share FROM nations

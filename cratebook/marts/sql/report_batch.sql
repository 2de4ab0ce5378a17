WITH orders_mart AS (
    SELECT count(*) AS n
    FROM raw_orders
    LEFT JOIN raw_customer ON c_custkey = o_custkey
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    GROUP BY strftime(o_orderdate, '%Y-%m'), n_name, o_orderpriority
), customers_mart AS (
    SELECT count(DISTINCT c_custkey) AS n
    FROM raw_customer
    LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    LEFT JOIN raw_region ON r_regionkey = n_regionkey
    GROUP BY r_name, n_name, c_mktsegment
), suppliers_mart AS (
    SELECT count(DISTINCT s_suppkey) AS n
    FROM raw_supplier
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    LEFT JOIN raw_region ON r_regionkey = n_regionkey
    GROUP BY r_name, n_name
), parts_mart AS (
    SELECT count(DISTINCT p_partkey) AS n
    FROM raw_partsupp
    LEFT JOIN raw_part ON p_partkey = ps_partkey
    LEFT JOIN raw_supplier ON s_suppkey = ps_suppkey
    LEFT JOIN raw_nation ON n_nationkey = s_nationkey
    GROUP BY n_name, p_type, p_container
)
SELECT
    'lineitems' AS mart,
    'l_orderkey,count,sum_extendprice,mean_discount,mean_tax,delivery_days,'
        || 'a_return_flags,r_return_flags,n_return_flags' AS column_names,
    count(*) AS row_count,
    coalesce(sum(n), 0)::BIGINT AS count_total
FROM (SELECT count(l_orderkey) AS n FROM raw_lineitem GROUP BY l_orderkey)
UNION ALL
SELECT
    'orders',
    'o_month,n_name,o_orderpriority,orders_count,avg_order_price,sum_order_price,min_order_price,'
        || 'max_order_price,f_order_status,o_order_status,p_order_status',
    count(*),
    coalesce(sum(n), 0)::BIGINT
FROM orders_mart
UNION ALL
SELECT
    'customers',
    'r_name,n_name,c_mktsegment,unique_customers_count,avg_acctbal,mean_acctbal,min_acctbal,max_acctbal',
    count(*),
    coalesce(sum(n), 0)::BIGINT
FROM customers_mart
UNION ALL
SELECT
    'suppliers',
    'r_name,n_name,unique_supplers_count,avg_acctbal,mean_acctbal,min_acctbal,max_acctbal',
    count(*),
    coalesce(sum(n), 0)::BIGINT
FROM suppliers_mart
UNION ALL
SELECT
    'parts',
    'n_name,p_type,p_container,parts_count,avg_retailprice,size,mean_retailprice,min_retailprice,'
        || 'max_retailprice,avg_supplycost,mean_supplycost,min_supplycost,max_supplycost',
    count(*),
    coalesce(sum(n), 0)::BIGINT
FROM parts_mart

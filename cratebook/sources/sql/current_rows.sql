WITH current_lines AS (
    SELECT * FROM raw_lineitem WHERE l_orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY l_loaded_at DESC) = 1
), current_orders AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY o_loaded_at DESC) = 1
), current_customers AS (
    SELECT * FROM raw_customer QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY c_loaded_at DESC) = 1
), current_suppliers AS (
    SELECT * FROM raw_supplier QUALIFY row_number() OVER (PARTITION BY s_suppkey ORDER BY s_loaded_at DESC) = 1
), current_parts AS (
    SELECT * FROM raw_part QUALIFY row_number() OVER (PARTITION BY p_partkey ORDER BY p_loaded_at DESC) = 1
), current_offers AS (
    SELECT * FROM raw_partsupp
    QUALIFY row_number() OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY ps_loaded_at DESC) = 1
)

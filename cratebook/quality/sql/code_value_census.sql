WITH codes AS (
    SELECT 'l_returnflag' AS column_name, l_returnflag AS raw_value, l_loaded_at AS loaded_at FROM raw_lineitem
    UNION ALL SELECT 'o_orderstatus', o_orderstatus, o_loaded_at FROM raw_orders
    UNION ALL SELECT 'o_orderpriority', o_orderpriority, o_loaded_at FROM raw_orders
    UNION ALL SELECT 'c_mktsegment', c_mktsegment, c_loaded_at FROM raw_customer
    UNION ALL SELECT 'p_type', p_type, p_loaded_at FROM raw_part
    UNION ALL SELECT 'p_container', p_container, p_loaded_at FROM raw_part
), census AS (
    SELECT column_name, raw_value, nullif(upper(trim(raw_value, ' ')), '') AS clean_value,
        count(*) AS row_count, min(loaded_at)::DATE AS first_seen
    FROM codes
    GROUP BY ALL
)
SELECT
    column_name,
    raw_value,
    row_count,
    row_count / sum(row_count) OVER (PARTITION BY column_name) AS row_share,
    clean_value,
    count(*) OVER (PARTITION BY column_name, clean_value) AS spellings,
    first_seen
FROM census

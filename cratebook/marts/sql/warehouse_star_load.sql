WITH loads AS (
    FROM (VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP 'infinity')) AS loads (number, until)
), lines AS (
    FROM loads JOIN raw_lineitem ON l_loaded_at < until WHERE l_orderkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY number, l_orderkey, l_linenumber ORDER BY l_loaded_at DESC) = 1
), headers AS (
    SELECT number, o_orderkey AS l_orderkey, o_custkey FROM loads JOIN raw_orders ON o_loaded_at < until
    QUALIFY row_number() OVER (PARTITION BY number, o_orderkey ORDER BY o_loaded_at DESC) = 1
), facts AS (
    SELECT
        number,
        unnest(['customer', 'supplier', 'part']) AS dimension,
        unnest([o_custkey, l_suppkey, l_partkey]) AS source_key,
        l_extendedprice
    FROM lines
    LEFT JOIN headers USING (number, l_orderkey)
), landed AS (
    SELECT 'customer' AS dimension, c_custkey AS source_key, c_loaded_at AS loaded_at FROM raw_customer
    UNION ALL SELECT 'supplier', s_suppkey, s_loaded_at FROM raw_supplier
    UNION ALL SELECT 'part', p_partkey, p_loaded_at FROM raw_part
), mentions AS (
    SELECT *, 'fact' AS kind FROM facts
    UNION ALL SELECT number, dimension, source_key, NULL, 'row' FROM loads JOIN landed ON loaded_at < until
    UNION ALL SELECT 1, unnest(['customer', 'supplier', 'part']), NULL, NULL, 'placeholder'
)
SELECT
    dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY min(number), source_key NULLS FIRST) - 1 AS surrogate_key,
    source_key,
    min(number) AS first_load,
    CASE
        WHEN source_key IS NULL THEN 'unknown'
        WHEN count(*) FILTER (kind = 'row') = 0 THEN 'inferred'
        WHEN min(number) FILTER (kind = 'row') > min(number) THEN 'completed'
        ELSE 'known'
    END AS state,
    count(*) FILTER (kind = 'fact' AND number = 2) AS fact_lines,
    coalesce(sum(l_extendedprice::DECIMAL(18, 2)) FILTER (number = 2), 0)::DOUBLE AS gross_value
FROM mentions
GROUP BY dimension, source_key

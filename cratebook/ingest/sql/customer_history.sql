WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT c_custkey, c_nationkey, c_mktsegment, c_loaded_at FROM raw_customer)
    WINDOW versions AS (PARTITION BY c_custkey ORDER BY c_loaded_at)
    QUALIFY row_number() OVER versions = 1
        OR c_nationkey IS DISTINCT FROM lag(c_nationkey) OVER versions
        OR c_mktsegment IS DISTINCT FROM lag(c_mktsegment) OVER versions
)
SELECT
    c_custkey,
    (row_number() OVER periods)::INTEGER AS period_number,
    c_nationkey,
    c_mktsegment,
    c_loaded_at AS valid_from,
    lead(c_loaded_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY c_custkey ORDER BY c_loaded_at)

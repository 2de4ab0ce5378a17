SELECT
    c_custkey,
    c_mktsegment,
    c_acctbal,
    rank() OVER (ORDER BY c_acctbal) AS overall_rank,
    rank() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal) AS segment_rank,
    (10 * (overall_rank - 1) // count(*) OVER () + 1)::INTEGER AS decile
FROM current_customers
WHERE c_acctbal IS NOT NULL

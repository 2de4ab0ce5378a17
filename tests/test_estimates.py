"""Validate sketch estimates and stratified samples against exact counts."""

import math
import statistics

from cratebook.analytics.customers import (
    approx_active_customers,
    estimate_distinct_customers,
)
from cratebook.analytics.samples import orders_stratified_sample
from cratebook.operators.sampling import stratified_sample
from tests.support.compare import (
    assert_rows_equal,
    query_duckdb,
    is_close_count,
    collect_rows,
)

ORDERS_BY_NATION_SQL = """SELECT n_name, date_trunc('month', o_orderdate) AS month, o_custkey FROM raw_orders
    LEFT JOIN current_customers ON c_custkey = o_custkey LEFT JOIN raw_nation ON n_nationkey = c_nationkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"""


def test_active_customer_estimates_and_sketch_range_queries_are_within_tolerance(
    spark, lake, out_dir
):
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(approx_active_customers(spark, lake, out_dir))
    }
    exact_sql = f"""SELECT m.n_name, strftime(m.month, '%Y-%m'), count(*) FILTER (o.month = m.month),
            count(DISTINCT o_custkey) FILTER (o.month = m.month), count(DISTINCT o_custkey)
        FROM (SELECT DISTINCT n_name, month FROM ({ORDERS_BY_NATION_SQL})) m JOIN ({ORDERS_BY_NATION_SQL}) o
        ON o.n_name IS NOT DISTINCT FROM m.n_name AND datediff('month', o.month, m.month) BETWEEN 0 AND 11
        GROUP BY ALL"""
    for nation, month, expected_row_count, *exact_counts in query_duckdb(
        lake, exact_sql
    ):
        row_count, *estimated_counts = estimates.pop((nation, month))
        assert row_count == expected_row_count
        assert all(map(is_close_count, estimated_counts, exact_counts))
    assert not estimates

    range_estimates = dict(
        collect_rows(
            estimate_distinct_customers(
                spark.read.parquet(f"{out_dir}/buyer_sketches"), "2023-01", "2024-06"
            )
        )
    )
    exact_sql = f"""SELECT n_name, count(DISTINCT o_custkey) FROM ({ORDERS_BY_NATION_SQL})
        WHERE month BETWEEN '2023-01-01' AND '2024-06-01' GROUP BY ALL"""
    assert all(
        is_close_count(range_estimates[nation], count)
        for nation, count in query_duckdb(lake, exact_sql)
    )


def test_sample_is_stratified_by_priority_and_includes_all_line_items(
    spark, lake, out_dir
):
    sample_df = orders_stratified_sample(spark, lake, out_dir)
    keys = [key for (key,) in collect_rows(sample_df, "o_orderkey")]
    strata_sql = "SELECT o_orderpriority, count(*) / ceil(count(*) / 100), ceil(count(*) / 100)::INT FROM current_orders"
    sample_sql = f"""SELECT o_orderkey, o_orderpriority, o_totalprice, count(l_orderkey) FROM current_orders
        LEFT JOIN raw_lineitem ON l_orderkey = o_orderkey WHERE o_orderkey IN {keys} GROUP BY ALL"""
    orders_df, lineitems_df = (
        spark.read.parquet(f"{out_dir}/sample_{name}")
        for name in ("orders", "lineitems")
    )

    assert_rows_equal(
        sample_df.groupBy("o_orderpriority", "weight").count(),
        query_duckdb(lake, f"{strata_sql} GROUP BY ALL"),
    )
    assert_rows_equal(sample_df.drop("weight"), query_duckdb(lake, sample_sql))
    assert_rows_equal(
        orders_df.drop("weight"),
        query_duckdb(lake, f"SELECT * FROM current_orders WHERE o_orderkey IN {keys}"),
    )
    assert_rows_equal(
        lineitems_df,
        query_duckdb(lake, f"SELECT * FROM raw_lineitem WHERE l_orderkey IN {keys}"),
    )


def test_sample_is_uniform_over_keys_and_deterministic_per_seed(spark):
    df = spark.range(90_001).selectExpr(
        "id", "if(id % 3 = 0, NULL, 'common') AS stratum"
    )

    def sample_keys(population_df, seed: int) -> set[int]:
        return {
            key
            for (key,) in collect_rows(
                stratified_sample(population_df, "stratum", "id", 1, seed), "id"
            )
        }

    baseline_keys = sample_keys(df, seed=0)
    assert len(baseline_keys) == 301 + 600
    assert abs(
        statistics.mean(key <= 45_000 for key in baseline_keys) - 0.5
    ) <= 2.5 / math.sqrt(len(baseline_keys))
    assert sample_keys(df.repartition(5), seed=0) == baseline_keys
    assert len(sample_keys(df, seed=1) & baseline_keys) < 30

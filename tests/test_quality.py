from datetime import date, datetime, timedelta

from pyspark.sql.types import StructType

from cratebook.quality.lines import lineitems_quarantine, unit_price_outliers
from cratebook.quality.profile import (
    find_heavy_hitters,
    profile_columns,
    raw_column_profile,
)
from cratebook.quality.reconciliation import order_line_reconciliation
from cratebook.quality.volumes import load_volume_audit
from cratebook.sources.tables import LINEITEM, ORDERS, VERSIONED_TABLES
from tests.support.compare import (
    assert_rows_equal,
    query_duckdb,
    is_close_count,
    collect_rows,
)
from tests.support.lakes import make_records, write_lake


def compute_exact_profile(lake: str, table: str, column: str, dtype: str) -> tuple:
    string_aggs = (
        f"count(*) FILTER (trim({column}, ' ') = ''), max(length({column}))"
        if dtype == "string"
        else "NULL, NULL"
    )
    numeric_aggs = (
        f"min({column})::DOUBLE, max({column})::DOUBLE"
        if dtype in ("int", "bigint", "double")
        else "NULL, NULL"
    )
    count_aggs = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
    return query_duckdb(
        lake, f"SELECT {count_aggs}, {string_aggs}, {numeric_aggs} FROM {table}"
    )[0]


def test_profile_is_exact_except_for_distinct_counts(spark, lake):
    profile = {
        row[:2]: row[2:] for row in collect_rows(raw_column_profile(spark, lake))
    }
    for table in VERSIONED_TABLES:
        for field in StructType.fromDDL(table.schema):
            row_count, null_count, distinct_estimate, *other_stats = profile.pop(
                (table.name, field.name)
            )
            expected = compute_exact_profile(
                lake, table.name, field.name, field.dataType.simpleString()
            )
            assert (row_count, null_count, *other_stats) == (
                *expected[:2],
                *expected[3:],
            )
            assert is_close_count(distinct_estimate, expected[2])
    assert not profile


def test_profile_does_not_double_count_distinct_values_across_partitions(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "string(id % 200000) AS `odd name`"
    )
    [profile] = profile_columns({"wide": df}).collect()
    assert (profile.column_name, profile.row_count, profile.max_length) == (
        "odd name",
        600_000,
        6,
    )
    assert is_close_count(profile.distinct_estimate, 200_000)


def test_finds_heavy_hitters_among_rare_values_and_nulls(spark):
    key_expr = "CASE WHEN id >= 100000 THEN NULL WHEN id % 200 = 7 THEN -1 WHEN id < 502 THEN -2 ELSE id END AS key"
    df = spark.range(300_000, numPartitions=12).selectExpr(key_expr)
    assert_rows_equal(
        find_heavy_hitters({"key": df}, one_in=200), [("key", -1, 500, 100_000)]
    )


def test_union_of_clean_and_quarantined_lines_equals_input(
    spark, lake, out_dir, schema
):
    lineitems_quarantine(spark, lake, out_dir, schema)
    clean_df, quarantined_df = (
        spark.table(f"{schema}.lineitems_{name}") for name in ("clean", "quarantine")
    )
    assert not clean_df.isEmpty()
    assert_rows_equal(
        clean_df.unionByName(quarantined_df.drop("reasons")),
        query_duckdb(lake, "SELECT * FROM raw_lineitem"),
    )


def test_unit_price_of_exactly_three_times_median_is_not_an_outlier(spark, tmp_path):
    prices = [0.6, 0.6, 0.6, 1.8, 0.19, 1.81, 0.18]
    lines = make_records(
        "l_orderkey l_linenumber l_partkey l_quantity l_extendedprice",
        *((1, line_number, 7, 2.0, price) for line_number, price in enumerate(prices)),
    )
    outliers_df = unit_price_outliers(spark, write_lake(tmp_path, {LINEITEM: lines}))
    assert_rows_equal(outliers_df, [(1, 5, 7, 0.91, 0.3, 7), (1, 6, 7, 0.09, 0.3, 7)])


def test_reconciliation_tolerates_one_cent_difference_in_order_total(spark, tmp_path):
    tables = {
        ORDERS: make_records(
            "o_orderkey o_totalprice o_orderstatus",
            (1, 1.11, "F"),
            (2, 1.12, "F"),
            (3, 1.09, "O"),
        ),
        LINEITEM: make_records(
            "l_orderkey l_linenumber l_extendedprice l_tax l_linestatus",
            *((key, 1, 1.0, 0.1, "F") for key in range(4)),
        ),
    }
    findings_df = order_line_reconciliation(spark, write_lake(tmp_path, tables)).select(
        "orderkey", "finding"
    )
    assert_rows_equal(
        findings_df, [(0, "no_header"), (1, "ok"), (2, "total"), (3, "status")]
    )


def test_volume_audit_detects_missing_partial_and_doubled_loads_and_stale_feed(
    spark, tmp_path
):
    daily_counts = enumerate([100, 104, 97, 0, 101, 30, 99, 200, 120], start=1)
    orders = [
        {"o_orderkey": key, "o_loaded_at": datetime(2024, 1, day)}
        for day, count in daily_counts
        for key in range(count)
    ]
    lake = write_lake(
        tmp_path,
        {
            ORDERS: orders,
            LINEITEM: [{"l_linenumber": 1, "l_loaded_at": datetime(2024, 1, 10)}],
        },
    )
    findings_df = (
        load_volume_audit(spark, lake)
        .filter("finding != 'ok'")
        .select("load_day", "finding")
    )
    expected = {4: "missing", 6: "low", 8: "high", 10: "missing"}
    assert_rows_equal(
        findings_df,
        [(date(2024, 1, day), finding) for day, finding in expected.items()],
    )


def test_volume_audit_flags_every_day_of_long_outage_but_not_weekly_load_gaps(
    spark, tmp_path
):
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(90)]
    orders = [
        {"o_orderkey": key, "o_loaded_at": day}
        for day in days[:30] + days[60:]
        for key in range(50)
    ]
    weekly_lines = [
        {"l_linenumber": key, "l_loaded_at": day}
        for day in days[::7]
        for key in range(50)
    ]
    audit_df = load_volume_audit(
        spark, write_lake(tmp_path, {ORDERS: orders, LINEITEM: weekly_lines})
    )
    assert_rows_equal(
        audit_df.filter("finding != 'ok'"),
        [("raw_orders", day.date(), 0, 50, "missing") for day in days[30:60]],
    )

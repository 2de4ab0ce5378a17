"""Tests for sales and customer metrics on small, hand-checked inputs."""

from datetime import date, datetime

from cratebook.analytics.customers import (
    customer_balance_ranks,
    customer_cohort_retention,
)
from cratebook.analytics.sales import (
    orders_geography_rollup,
    orders_monthly_trend,
    orders_report_point_in_time,
)
from cratebook.sources.tables import CUSTOMER, NATION, ORDERS
from tests.support.compare import assert_rows_equal
from tests.support.lakes import Rows, make_records, write_lake


def orders(columns: str, *rows: tuple) -> Rows:
    return make_records(
        f"o_orderkey {columns}", *((key, *row) for key, row in enumerate(rows))
    )


def test_monthly_trend_fills_gaps_when_dst_skips_midnight_at_month_start(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    order_rows = orders(
        "o_orderdate o_totalprice", (date(2023, 9, 9), 5.0), (date(2024, 1, 2), 7.0)
    )
    assert_rows_equal(
        orders_monthly_trend(session, write_lake(tmp_path, {ORDERS: order_rows})).drop(
            "n_name", "revenue_prior_year"
        ),
        [
            ("2023-09", 1, 5.0, 5.0, 5.0),
            ("2023-10", 0, 0.0, 5.0, 5.0),
            ("2023-11", 0, 0.0, 5.0, 5.0),
            ("2023-12", 0, 0.0, 0.0, 5.0),
            ("2024-01", 1, 7.0, 7.0, 7.0),
        ],
    )


def test_rollup_subtotals_count_distinct_buyers_across_years(spark, tmp_path):
    order_rows = orders(
        "o_custkey o_orderdate",
        (1, date(2023, 1, 1)),
        (1, date(2024, 1, 1)),
        (None, date(2024, 1, 1)),
    )
    rollup_df = orders_geography_rollup(
        spark, write_lake(tmp_path, {ORDERS: order_rows})
    )
    subtotals = [(level, None, 3, 1) for level in ("nation", "region", "total")]
    expected = [("year", 2023, 1, 1), ("year", 2024, 2, 1), *subtotals]
    assert_rows_equal(
        rollup_df.select("level", "order_year", "orders_count", "buyers"), expected
    )


def test_point_in_time_report_uses_customer_nation_as_of_order_date(spark, tmp_path):
    customer_versions = [(1, 0, datetime(2024, 2, 1)), (1, 1, datetime(2024, 4, 1, 23))]
    tables = {
        NATION: make_records("n_nationkey n_name", (0, "ALBY"), (1, "BREN")),
        CUSTOMER: make_records("c_custkey c_nationkey c_loaded_at", *customer_versions),
        ORDERS: orders(
            "o_custkey o_orderdate", *((1, date(2024, month, 1)) for month in (1, 3, 4))
        ),
    }
    report_df = orders_report_point_in_time(spark, write_lake(tmp_path, tables))
    assert_rows_equal(
        report_df.select("o_month", "n_name"),
        [("2024-01", "ALBY"), ("2024-03", "ALBY"), ("2024-04", "BREN")],
    )


def test_retention_is_share_of_cohort_that_orders_again(spark, tmp_path):
    december = date(2023, 12, 31)
    february = date(2024, 2, 1)
    order_rows = orders(
        "o_custkey o_orderdate",
        (1, december),
        (2, december),
        (1, february),
        (1, february),
        (3, february),
    )
    assert_rows_equal(
        customer_cohort_retention(
            spark, write_lake(tmp_path, {ORDERS: order_rows})
        ).drop("revenue"),
        [
            ("2023-12", 0, 2, 2, 1.0),
            ("2023-12", 2, 2, 1, 0.5),
            ("2024-02", 0, 1, 1, 1.0),
        ],
    )


def test_tied_balances_share_rank_and_decile(spark, tmp_path):
    balances = [
        (1, "RETAIL", -5.0),
        (2, None, 0.0),
        (3, "RETAIL", 0.0),
        (4, None, 9.0),
        (5, None, None),
    ]
    lake = write_lake(
        tmp_path,
        {CUSTOMER: make_records("c_custkey c_mktsegment c_acctbal", *balances)},
    )
    ranks_df = customer_balance_ranks(spark, lake).select(
        "c_custkey", "overall_rank", "segment_rank", "decile"
    )
    assert_rows_equal(
        ranks_df, [(1, 1, 1, 1), (2, 2, 1, 3), (3, 2, 2, 3), (4, 4, 2, 8)]
    )

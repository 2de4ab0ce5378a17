"""Tests for the five reports on small, hand-checked inputs and on groups whose joins are too large to materialize."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cratebook.functions.medians import sketched_median
from cratebook.marts.reports import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    MARTS,
    ORDERS_MART,
    PARTS_MART,
    SUPPLIERS_MART,
)
from cratebook.plans.parts import summarise_parts
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.jobs import SQL_DEFINITIONS
from tests.support.lakes import make_records, write_lake


def january_date(day: int) -> date:
    return date(2024, 1, day)


# Region 9, nation 99, customer 999, part 9 and supplier 9 do not exist.
TABLES = {
    REGION: make_records("r_regionkey r_name", (0, "NORTH")),
    NATION: make_records(
        "n_nationkey n_name n_regionkey", (0, "ALBY", 0), (1, "BREN", 9)
    ),
    LINEITEM: make_records(
        "l_orderkey l_partkey l_extendedprice l_discount l_tax l_returnflag l_shipdate l_receiptdate",
        (1, 10, 100.0, 0.02, 0.01, "A", january_date(1), january_date(5)),
        (1, None, 50.5, 0.04, 0.03, "R", january_date(2), january_date(2)),
        (1, 12, None, 0.08, None, "N", january_date(3), None),
        (1, 13, 10.0, 0.06, 0.05, None, january_date(10), january_date(8)),
        (2, 10, 5.0, None, 0.0, "n", None, january_date(5)),
        (None, 1, 1.0, 0.01, 0.01, "X", january_date(1), january_date(2)),
    ),
    ORDERS: make_records(
        "o_orderkey o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority",
        (1, 1, "F", 100.0, january_date(15), "1-RUSH"),
        (2, 2, "O", 400.0, january_date(31), "1-RUSH"),
        (3, 3, "P", 50.0, date(2024, 2, 1), "5-STANDBY"),
        (4, 999, None, None, date(2024, 2, 2), "5-STANDBY"),
        (5, 2, "F ", 10.0, None, "1-RUSH"),
    ),
    CUSTOMER: make_records(
        "c_custkey c_nationkey c_mktsegment c_acctbal",
        *[
            (1, 0, "RETAIL", 10.0),
            (1, 0, "RETAIL", 10.0),
            (2, 0, "RETAIL", 40.0),
            (3, 99, "TRADE", None),
        ],
    ),
    SUPPLIER: make_records(
        "s_suppkey s_nationkey s_acctbal", (1, 0, 5.0), (2, 0, 7.0), (3, 1, -1.0)
    ),
    PART: make_records(
        "p_partkey p_type p_container p_size p_retailprice",
        (1, "CAST", "BOX", 7, 900.0),
        (2, "CAST", "BOX", 3, 950.0),
    ),
    PARTSUPP: make_records(
        "ps_partkey ps_suppkey ps_supplycost",
        (1, 1, 1.0),
        (1, 2, 3.0),
        (2, 1, 2.0),
        (9, 1, 4.0),
        (1, 9, 5.0),
    ),
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory) -> RawLayer:
    return RawLayer(spark, write_lake(tmp_path_factory.mktemp("by_hand"), TABLES))


def test_lineitems_report_uses_lower_median_and_does_not_count_null_keys(raw):
    assert_rows_equal(
        LINEITEMS_MART.report(raw),
        [
            (None, 0, 1.0, 0.01, 0.01, 1.0, 0, 0, 0),
            (1, 4, 160.5, 0.04, 0.03, 2 / 3, 1, 1, 1),
            (2, 1, 5.0, None, 0.0, None, 0, 0, 0),
        ],
    )


def test_orders_report_counts_once_per_customer_row_and_keeps_unmatched_orders(raw):
    assert_rows_equal(
        ORDERS_MART.report(raw),
        [
            ("2024-02", None, "5-STANDBY", 2, 50.0, 50.0, 50.0, 50.0, 0, 0, 1),
            (None, "ALBY", "1-RUSH", 1, 10.0, 10.0, 10.0, 10.0, 0, 0, 0),
            ("2024-01", "ALBY", "1-RUSH", 3, 200.0, 600.0, 100.0, 400.0, 2, 1, 0),
        ],
    )


def test_duplicate_customer_is_counted_once_but_weighted_twice(raw):
    assert_rows_equal(
        CUSTOMERS_MART.report(raw),
        [
            (None, None, "TRADE", 1, None, None, None, None),
            ("NORTH", "ALBY", "RETAIL", 2, 20.0, 10.0, 10.0, 40.0),
        ],
    )


def test_suppliers_report_keeps_suppliers_with_unknown_region(raw):
    assert_rows_equal(
        SUPPLIERS_MART.report(raw),
        [
            ("NORTH", "ALBY", 2, 6.0, 5.0, 5.0, 7.0),
            (None, "BREN", 1, -1.0, -1.0, -1.0, -1.0),
        ],
    )


def test_parts_report_weights_by_offer_count_and_does_not_count_unknown_parts(raw):
    assert_rows_equal(
        PARTS_MART.report(raw),
        [
            (None, "CAST", "BOX", 1, 900.0, 7, 900.0, 900.0, 900.0, 5.0, 5.0, 5.0, 5.0),
            ("ALBY", None, None, 0, None, None, None, None, None, 4.0, 4.0, 4.0, 4.0),
            (
                "ALBY",
                "CAST",
                "BOX",
                2,
                2750 / 3,
                17,
                900.0,
                900.0,
                950.0,
                2.0,
                2.0,
                1.0,
                3.0,
            ),
        ],
    )


def test_parts_report_groups_by_string_values_with_nulls_and_duplicate_nation_names(
    spark, tmp_path
):
    parts = [
        (1, "TIN", None),
        (1, None, "TIN"),
        (2, None, None),
        (3, "", ""),
        (3, "", ""),
    ]
    offers = [
        (part, supplier, float(part + supplier))
        for part in (1, 2, 3, 9)
        for supplier in (1, 2, 3, 9)
    ]
    tables = {
        PART: make_records(
            "p_partkey p_type p_container p_retailprice p_size",
            *((*row, 5.0, 1) for row in parts),
        ),
        PARTSUPP: make_records(
            "ps_partkey ps_suppkey ps_supplycost", *offers, *offers[:3], (1, 1, None)
        ),
        SUPPLIER: make_records(
            "s_suppkey s_nationkey", (1, 1), (2, 2), (3, 3), (3, None)
        ),
        NATION: make_records("n_nationkey n_name", (1, "ALBY"), (2, "ALBY"), (3, None)),
    }
    lake = write_lake(tmp_path / "lake", tables)
    assert_matches_sql(
        PARTS_MART.report(RawLayer(spark, lake)), SQL_DEFINITIONS["parts_report"], lake
    )


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_reports_accept_uppercase_column_names_and_timestamps_for_dates(
    spark, awkward_lake, tmp_path, mart
):
    for table in mart.inputs:
        df = RawLayer(spark, awkward_lake).read(table)
        date_columns = [name for name, dtype in df.dtypes if dtype == "date"]
        df = df.withColumns(
            {
                name: expr(f"timestamp({name}) + INTERVAL 22 HOURS")
                for name in date_columns
            }
        )
        df.toDF(*map(str.upper, df.columns)).write.parquet(
            str(tmp_path / table.short_name)
        )
    report_df = mart.report(RawLayer(spark, str(tmp_path / "{table}")))
    assert_matches_sql(report_df, SQL_DEFINITIONS[f"{mart.name}_report"], awkward_lake)


def test_sketched_median_returns_lower_median_across_group_sizes(spark):
    df = spark.range(1, 100).selectExpr(
        "id AS size", "explode(sequence(1, id)) AS step"
    )
    df = df.selectExpr("size", "explode(array((step - 3) / 100, NULL)) AS rate")
    medians_df = df.groupBy("size").agg(sketched_median("rate"))
    assert_rows_equal(
        medians_df, [(size, ((size + 1) // 2 - 3) / 100) for size in range(1, 100)]
    )


def test_duplicate_keys_in_three_tables_are_weighted_without_join_explosion(spark):
    num_offers = 1_500_000
    num_parts = 100_000
    num_suppliers = 10_000
    # All keys are 0, but are computed so that constant folding cannot eliminate the joins.
    key_expr = "id div 1000000000"
    price_expr = "id / 100"
    offers_df = (
        spark.range(num_offers)
        .selectExpr(key_expr, key_expr, price_expr)
        .toDF("ps_partkey", "ps_suppkey", "ps_supplycost")
    )
    parts_df = spark.range(num_parts).selectExpr(
        f"{key_expr} AS p_partkey",
        "'CAST' AS p_type",
        "'BOX' AS p_container",
        "2 AS p_size",
        f"{price_expr} AS p_retailprice",
    )
    suppliers_df = spark.range(num_suppliers).selectExpr(
        f"{key_expr} AS s_suppkey", f"{key_expr} AS s_nationkey"
    )
    nations_df = spark.range(1).selectExpr("id AS n_nationkey", "string(id) AS n_name")

    [row] = summarise_parts(offers_df, parts_df, suppliers_df, nations_df).collect()
    assert (row.parts_count, row.size) == (
        1,
        2 * num_offers * num_parts * num_suppliers,
    )
    for measure, num_values in {
        "supplycost": num_offers,
        "retailprice": num_parts,
    }.items():
        assert (row[f"min_{measure}"], row[f"max_{measure}"]) == (
            0,
            (num_values - 1) / 100,
        )
        assert np.isclose(row[f"avg_{measure}"], (num_values - 1) / 200, rtol=1e-9)
        assert row[f"mean_{measure}"] == (num_values // 2 - 1) / 100

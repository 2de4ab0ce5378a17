"""Test pricing and inventory metrics against hand-calculated results on small datasets."""

import math
from datetime import date, datetime
from statistics import NormalDist

from cratebook.analytics.inventory import open_demand_allocation, reorder_points
from cratebook.analytics.pricing import revenue_bridge, supply_cost_index
from cratebook.sources.tables import LINEITEM, ORDERS, PARTSUPP
from tests.support.compare import assert_rows_equal
from tests.support.lakes import make_lineitems, make_records, write_lake


def test_revenue_bridge_decomposes_change_into_volume_price_new_and_lost(
    spark, tmp_path
):
    prior_date = date(2023, 5, 1)
    current_date = date(2024, 12, 31)
    lineitems = make_lineitems(
        "l_partkey l_shipdate l_quantity l_extendedprice",
        *[
            (1, prior_date, 10.0, 100.0),
            (1, current_date, 12.0, 132.0),
            (2, prior_date, 1.0, 7.0),
            (3, current_date, 1.0, 5.0),
        ],
    )
    assert_rows_equal(
        revenue_bridge(spark, write_lake(tmp_path, {LINEITEM: lineitems})),
        [
            (None, 2023, *[None] * 5, 107.0, False),
            (None, 2024, 107.0, 20.0, 12.0, 5.0, -7.0, 137.0, False),
        ],
    )


def test_revenue_bridge_compares_partial_year_with_prior_year_to_date(spark, tmp_path):
    lineitems = make_lineitems(
        "l_partkey l_shipdate l_quantity l_extendedprice",
        *[
            (1, date(2024, 1, 10), 1.0, 10.0),
            (1, date(2024, 1, 11), 9.0, 90.0),
            (2, date(2024, 8, 1), 1.0, 500.0),
        ],
        (1, date(2025, 1, 10), 2.0, 20.0),
    )
    bridge_df = revenue_bridge(spark, write_lake(tmp_path, {LINEITEM: lineitems}))
    assert_rows_equal(
        bridge_df.filter("ship_year = 2025"),
        [(None, 2025, 10.0, 10.0, 0.0, 0.0, 0.0, 20.0, True)],
    )


def test_cost_index_reflects_price_changes_but_not_new_offers(spark, tmp_path):
    loads = [
        (1, 1, 10.0),
        (2, 1, 30.0),
        (3, 2, 900.0),
        (3, 2, 900.0),
        (1, 4, 80.0),
        (2, 4, 30.0),
        (3, 5, None),
    ]
    partsupp = make_records(
        "ps_partkey ps_suppkey ps_loaded_at ps_supplycost",
        *((part, 1, datetime(2024, month, 1), cost) for part, month, cost in loads),
    )
    assert_rows_equal(
        supply_cost_index(spark, write_lake(tmp_path, {PARTSUPP: partsupp})),
        [
            (None, "2024-01", 2, 0, 0, 100.0),
            (None, "2024-02", 1, 0, 2, 100.0),
            (None, "2024-04", 0, 1, 3, 200.0),
        ],
    )


def test_safety_stock_increases_with_demand_and_lead_time_variability(spark, tmp_path):
    steady = [(1, 5, 3.0), (2, 6, 3.0)]
    variable_demand = [(2, 6, 6.0)]
    variable_lead_time = [(1, 3, 3.0), (2, 8, 3.0)]
    lineitems = make_lineitems(
        "l_partkey l_shipdate l_receiptdate l_quantity",
        *(
            (part, date(2024, 1, ship_day), date(2024, 1, receipt_day), quantity)
            for part, shipments in enumerate(
                [steady, variable_demand, variable_lead_time]
            )
            for ship_day, receipt_day, quantity in shipments
        ),
    )
    partsupp = make_records(
        "ps_partkey ps_suppkey ps_availqty", (0, 1, 15), (1, 1, 15), (2, 1, -3)
    )
    lake = write_lake(tmp_path, {LINEITEM: lineitems, PARTSUPP: partsupp})
    assert_rows_equal(
        reorder_points(spark, lake, period_days=2, service_level=NormalDist().cdf(1)),
        [
            (0, 15, 3.0, 4.0, 0.0, 12.0, False),
            (1, 15, 3.0, 4.0, math.sqrt(4 * 3**2), 18.0, True),
            (2, 0, 3.0, 4.0, math.sqrt(3**2 * 2**2), 18.0, True),
        ],
    )


def test_product_without_receipts_falls_back_to_global_lead_time(spark, tmp_path):
    ship_date = date(2024, 1, 1)
    lineitems = make_lineitems(
        "l_partkey l_shipdate l_receiptdate l_quantity",
        (1, ship_date, date(2024, 1, 5), 1.0),
        (2, ship_date, None, 3.0),
    )
    reorder_df = reorder_points(
        spark, write_lake(tmp_path, {LINEITEM: lineitems}), period_days=1
    )
    assert_rows_equal(
        reorder_df.select("p_partkey", "lead_days", "reorder_point"),
        [(1, 4.0, 4.0), (2, 4.0, 12.0)],
    )


def test_stock_allocation_is_fifo_with_undated_orders_last(spark, tmp_path):
    tables = {
        LINEITEM: make_lineitems(
            "l_partkey l_suppkey l_quantity", (1, 1, 1.0), (1, 1, 4.0), (1, 1, 2.5)
        ),
        ORDERS: make_records(
            "o_orderkey o_orderdate", (1, date(2024, 2, 1)), (2, date(2024, 1, 1))
        ),
        PARTSUPP: make_records("ps_partkey ps_suppkey ps_availqty", (1, 1, 5)),
    }
    allocation_df = open_demand_allocation(spark, write_lake(tmp_path, tables))
    expected = [(2, 2.5, 0.0), (1, 2.5, 1.5), (0, 0.0, 1.0)]
    assert_rows_equal(
        allocation_df.select("l_orderkey", "allocated", "shortfall"), expected
    )

"""Test audits and analyses on boundary values and ties against manually calculated results."""

from collections.abc import Iterator
from concurrent.futures import Future
from datetime import date, datetime, timedelta

import pytest

from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDER_CHANGES,
    ORDERS,
    PART,
    PARTSUPP,
    SUPPLIER,
)
from tests.support.compare import assert_rows_equal
from tests.support.jobs import run_job
from tests.support.lakes import make_lineitems, make_records, write_lake
from tests.support.parallel import submit_selected_tests

OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 9, 1)
NATIONS = {NATION: make_records("n_nationkey n_name", (1, "NORTH"), (2, "SOUTH"))}


def date_at_offset(days: int) -> date:
    return date(2024, 1, 1) + timedelta(days)


def end_of_day(days: int) -> datetime:
    return datetime(2024, 1, 1, 23, 59, 59) + timedelta(days)


# Order 1 has two versions and its customer changed nation. Order 2 has a null customer key, order 3 an unmatched one.
TABLES_WITH_DUPLICATES = NATIONS | {
    CUSTOMER: make_records(
        "c_custkey c_nationkey c_mktsegment c_acctbal c_loaded_at",
        (7, 1, "A", 9.0, OLD),
        (7, 2, "A", 4.0, NEW),
    ),
    ORDERS: make_records(
        "o_orderkey o_custkey o_orderdate o_totalprice o_orderstatus o_loaded_at",
        *[
            (1, 7, date_at_offset(30), 10.0, "O", OLD),
            (1, 7, date_at_offset(31), 30.0, "F", NEW),
        ],
        *[
            (2, None, None, None, " f", NEW),
            (3, 8, date_at_offset(31), 5.0, "", NEW),
            (3, 8, date_at_offset(31), 5.0, "", NEW),
        ],
    ),
}
SINGLE_ORDER_TABLES = {
    LINEITEM: make_records(
        "l_orderkey l_linenumber l_extendedprice l_discount l_shipdate l_receiptdate",
        *[
            (1, 1, 10.0, 0.1, date_at_offset(0), date_at_offset(5)),
            (1, 2, None, 0.2, date_at_offset(2), date_at_offset(0)),
            (None, 1, 3.0, None, date_at_offset(0), None),
        ],
    )
}
ORDER_CHANGE_TABLES = {
    ORDER_CHANGES: make_records(
        "ch_seq ch_op ch_orderkey ch_orderstatus ch_changed_at ch_loaded_at",
        *[
            (1, "I", 1, "O", OLD, OLD),
            (1, "I", 1, "O", OLD, OLD),
            (4, "D", 1, None, OLD, OLD + timedelta(hours=24)),
        ],
        (2, "U", 1, "F", OLD, OLD + timedelta(hours=24, microseconds=1)),
    )
}

# Job name -> (input tables, query fragment that selects from {result}, expected rows).
CASES = {
    "join_key_audit": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result} WHERE child_column = 'o_custkey'",
        [("o_custkey", 5, 1, 2, 1, 2, 7)],
    ),
    "repeated_key_audit": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result} WHERE row_count = 5",
        [("raw_orders", 5, 0, 3, 2, 1, 1, 2)],
    ),
    "code_value_census": (
        TABLES_WITH_DUPLICATES,
        "raw_value, row_share, clean_value, spellings FROM {result} WHERE column_name = 'o_orderstatus'",
        [
            ("O", 0.2, "O", 1),
            ("F", 0.2, "F", 2),
            (" f", 0.2, "F", 2),
            ("", 0.4, None, 1),
        ],
    ),
    "orders_mart_reconciliation": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [
            ("2024-01", 0, 0.0, 1, 10.0, 2, 20.0),
            ("2024-02", 2, 35.0, 3, 40.0, 4, 70.0),
            (None, 1, 0.0, 1, 0.0, 1, 0.0),
        ],
    ),
    "nation_scorecard": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [
            ("NORTH", 2, 40.0, 1, 0, 0, 4 / 9),
            ("SOUTH", 2, 40.0, 1, 0, 0, 4 / 9),
            (None, 3, 10.0, 0, 0, 0, 1 / 9),
        ],
    ),
    "late_arrival_profile": (
        {
            ORDERS: make_records(
                "o_orderkey o_orderdate o_loaded_at",
                *(
                    (key, date_at_offset(0), end_of_day(lag))
                    for key, lag in [(1, 30), (2, 31), (3, 90), (4, 91), (1, 200)]
                ),
            )
        },
        "* FROM {result}",
        [("2024-01", 4, 31, 91, 91, 0.25, 0.75)],
    ),
    "top_customers_per_nation": (
        {
            CUSTOMER: make_records("c_custkey", *zip(range(11))),
            ORDERS: make_records(
                "o_orderkey o_custkey o_orderdate o_totalprice",
                *[(key, key, date_at_offset(0), 0.3) for key in range(10)],
                *[
                    (10, 10, date_at_offset(0), 0.1),
                    (11, 10, date_at_offset(0), 0.2),
                ],  # Sum exceeds 0.3 in floating point
            ),
        },
        "position, c_custkey, revenue_share FROM {result}",
        [(key + 1, key, 1 / 11) for key in range(10)],
    ),
    "customer_order_summary": (
        {
            CUSTOMER: make_records("c_custkey", (1,), (2,), (3,)),
            ORDERS: make_records(
                "o_orderkey o_custkey o_orderdate o_totalprice o_orderstatus",
                *[
                    (1, 1, date_at_offset(0), 1.0, "P"),
                    (2, 1, date_at_offset(7), 2.0, "o"),
                    (3, 1, date_at_offset(9), None, "O"),
                ],
                *[
                    (4, 2, date_at_offset(3), 4.0, "O"),
                    (5, 2, date_at_offset(3), 5.0, "F"),
                    (6, None, date_at_offset(20), 9.0, "O"),
                ],
            ),
        },
        "c_custkey, orders_count, spend, open_value, days_idle, longest_gap_days FROM {result}",
        [
            (1, 3, 3.0, 1.0, 11, 7),
            (2, 2, 9.0, 4.0, 17, None),
            (3, 0, 0.0, 0.0, None, None),
        ],
    ),
    "order_fulfilment_by_priority": (
        {
            ORDERS: make_records(
                "o_orderkey o_orderdate",
                *((key, date_at_offset(0)) for key in range(5)),
            ),
            LINEITEM: make_lineitems(
                "l_commitdate l_receiptdate",
                (date_at_offset(5), date_at_offset(5)),
                (date_at_offset(5), date_at_offset(6)),
                (None, date_at_offset(1)),
                (date_at_offset(5), None),
            ),
        },
        "* FROM {result}",
        [("2024-01", None, 5, 3, 2, 4.0)],
    ),
    "nation_trade_flows": (
        TABLES_WITH_DUPLICATES | SINGLE_ORDER_TABLES,
        "* FROM {result}",
        [(None, "SOUTH", 2024, 2, 1, 9.0, 1.5)],
    ),
    "supplier_delivery_scorecard": (
        {
            SUPPLIER: make_records("s_suppkey", (1,), (2,), (3,)),
            LINEITEM: make_lineitems(
                "l_suppkey l_commitdate l_receiptdate l_returnflag",
                *[
                    (1, date_at_offset(5), date_at_offset(5), "R"),
                    (1, None, date_at_offset(5), "r"),
                    (1, date_at_offset(5), None, "R"),
                ],
                *[(2, date_at_offset(5), date_at_offset(6), "N")] * 3,
            ),
        },
        "s_suppkey, line_count, received_lines, on_time_rate, return_rate, nation_on_time_rate FROM {result}",
        [
            (1, 3, 2, 1.0, 0.5, 0.25),
            (2, 3, 3, 0.0, 0.0, 0.25),
            (3, 0, 0, None, None, 0.25),
        ],
    ),
    "delivery_days_percentiles": (
        {
            LINEITEM: make_lineitems(
                "l_shipmode l_shipdate l_receiptdate",
                *(
                    (" air" if n % 2 else "AIR", date_at_offset(0), date_at_offset(n))
                    for n in range(-1, 10)
                ),
            )
        },
        "* FROM {result}",
        [("AIR", 2024, 10, 4.5, 4, 8, 9, 9)],
    ),
    "returns_by_type_container": (
        {
            LINEITEM: make_lineitems(
                "l_partkey l_receiptdate l_returnflag l_extendedprice l_discount",
                *[
                    (1, date_at_offset(0), "R", 10.0, 0.5),
                    (1, date_at_offset(0), "R", 2.0, None),
                    (None, date_at_offset(0), "R", None, 0.1),
                ],
                *[(2, date_at_offset(0), "R ", 50.0, 0.0), (3, None, "R", 70.0, 0.0)],
            )
        },
        "* FROM {result}",
        [(None, None, 4, 3, 0.75, 1, 7.0)],
    ),
    "margin_by_supplier_nation": (
        {
            PARTSUPP: make_records(
                "ps_partkey ps_suppkey ps_supplycost ps_loaded_at",
                *[
                    (1, 1, 2.0, end_of_day(1)),
                    (1, 1, 3.0, end_of_day(2)),
                    (1, 1, None, end_of_day(3)),
                ],
            ),
            LINEITEM: make_lineitems(
                "l_partkey l_suppkey l_quantity l_extendedprice l_shipdate",
                *((1, 1, 2.0, 10.0, date_at_offset(n)) for n in range(4)),
            ),
        },
        "* FROM {result}",
        [(None, 2024, 2, 2, 20.0, 10.0, 10.0)],
    ),
    "cheapest_offer_per_part": (
        {
            PART: make_records("p_partkey p_retailprice", (1, 8.0), (2, 8.0)),
            SUPPLIER: make_records("s_suppkey", (1,), (2,), (3,)),
            PARTSUPP: make_records(
                "ps_partkey ps_suppkey ps_availqty ps_supplycost",
                *[
                    (1, 3, 1, 5.0),
                    (1, 2, 1, 5.0),
                    (1, 1, 0, 1.0),
                    (1, 9, 1, 1.0),
                    (2, 1, 1, None),
                ],
            ),
        },
        "* FROM {result}",
        [(1, 2, 2, None, 5.0, 5.0, 3.0), (2, 0, None, None, None, None, None)],
    ),
    "supplier_concentration": (
        {
            LINEITEM: make_lineitems(
                "l_suppkey l_extendedprice",
                (2, 0.1),
                (2, 0.2),
                (1, 0.3),
                (3, 0.0),
                (None, 9.0),
            )
        },
        "* FROM {result}",
        [(None, 0.6, 2, 1, 0.5, 0.5)],
    ),
    "parts_abc_classes": (
        {
            LINEITEM: make_lineitems(
                "l_partkey l_extendedprice",
                (1, 0.65),
                (3, 0.15),
                (2, 0.15),
                (4, 0.05),
                (5, -1.0),
            )
        },
        "l_partkey, position, cumulative_share, abc_class FROM {result}",
        [(1, 1, 0.65, "A"), (2, 2, 0.8, "A"), (3, 3, 0.95, "B"), (4, 4, 1.0, "C")],
    ),
    "goods_in_transit_daily": (
        {
            LINEITEM: make_lineitems(
                "l_shipdate l_receiptdate l_extendedprice",
                *[
                    (date_at_offset(0), date_at_offset(2), 0.1),
                    (date_at_offset(0), date_at_offset(0), 5.0),
                    (date_at_offset(0), None, 0.2),
                    (date_at_offset(9), date_at_offset(8), 7.0),
                ],
            )
        },
        "* FROM {result}",
        [
            (date_at_offset(0), 3, 1, 2, 0.3),
            (date_at_offset(1), 0, 0, 2, 0.3),
            (date_at_offset(2), 0, 1, 1, 0.2),
        ],
    ),
    "stock_cover": (
        {
            PART: make_records("p_partkey", (1,), (2,), (3,)),
            PARTSUPP: make_records(
                "ps_partkey ps_suppkey ps_availqty", (1, 1, 10), (2, 1, 10), (2, 2, -5)
            ),
            LINEITEM: make_lineitems(
                "l_partkey l_shipdate l_quantity",
                *[
                    (1, date_at_offset(1), 30.0),
                    (2, date_at_offset(1), 30.01),
                    (3, date_at_offset(0), 5.0),
                    (3, date_at_offset(90), 0.0),
                ],
            ),
        },
        "* FROM {result}",
        [
            (1, 10, 30.0, 30.0, False),
            (2, 10, 30.01, 900 / 30.01, True),
            (3, 0, 0.0, None, False),
        ],
    ),
    "stream_order_bursts": (
        {
            ORDERS: make_records(
                "o_orderkey o_custkey o_orderdate",
                *((n, 1, date_at_offset(n)) for n in [*range(0, 201, 3), 0, 202]),
            )
        },
        "* FROM {result}",
        [
            (1, date_at_offset(0), date_at_offset(198), 67),
            (1, date_at_offset(202), date_at_offset(202), 1),
        ],
    ),
    "stream_order_shipment_match": (
        {
            ORDERS: make_records(
                "o_orderkey o_orderdate",
                (0, date_at_offset(0)),
                (1, date_at_offset(0)),
                (2, date_at_offset(1)),
            ),
            LINEITEM: make_lineitems(
                "l_shipdate",
                (date_at_offset(30),),
                (date_at_offset(31),),
                (date_at_offset(0),),
            ),
        },
        "o_orderkey, shipped_lines, state FROM {result}",
        [(0, 1, "shipped"), (1, 0, "overdue"), (2, 0, "waiting")],
    ),
    "stream_hourly_change_counts": (
        ORDER_CHANGE_TABLES,
        "* FROM {result}",
        [(OLD, 1, 0, 1, 1, 1)],
    ),
    "stream_order_changes": (
        ORDER_CHANGE_TABLES,
        "change_count, last_seq, deleted, status_moves FROM {result}",
        [(3, 4, True, 1)],
    ),
    "stream_customer_balances": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [(None, "SOUTH", "A", 1, 4.0, 4.0, 4.0)],
    ),
    "stream_order_line_progress": (
        SINGLE_ORDER_TABLES,
        "* FROM {result}",
        [(1, 2, 2, 2, 0, 10.0, 1.5)],
    ),
    "stream_shipping_windows": (
        {
            LINEITEM: make_lineitems(
                "l_shipdate",
                (date_at_offset(0),),
                (date_at_offset(6),),
                (date_at_offset(7),),
            )
        },
        "window_start, row_count FROM {result} WHERE window_start BETWEEN '2023-12-31' AND '2024-01-02'",
        [(date_at_offset(-1), 1), (date_at_offset(0), 2), (date_at_offset(1), 2)],
    ),
    "orders_with_customers": (
        TABLES_WITH_DUPLICATES,
        "o_orderkey, c_nationkey, sum(times_counted) FROM {result} GROUP BY ALL",
        [(1, 1, 2), (1, 2, 2), (2, None, 1), (3, None, 2)],
    ),
    "offers_with_products": (
        {
            PART: make_records("p_partkey", (1,), (1,)),
            SUPPLIER: make_records("s_suppkey", (1,), (1,), (1,)),
            PARTSUPP: make_records("ps_partkey ps_suppkey", (1, 1), (2, 1), (2, 2)),
        },
        "ps_partkey, ps_suppkey, times_counted FROM {result}",
        [(1, 1, 6), (2, 1, 3), (2, 2, 1)],
    ),
    "order_completeness": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [(None, 5, 4, 4, 4)],
    ),
    "customers_per_segment": (TABLES_WITH_DUPLICATES, "* FROM {result}", [("A", 2, 1)]),
    "prices_per_priority": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [(None, 50.0, 12.5, 5.0, 30.0)],
    ),
    "statuses_per_priority": (
        TABLES_WITH_DUPLICATES,
        "* FROM {result}",
        [(None, 5, 1, 1, 0)],
    ),
    "order_months": (
        TABLES_WITH_DUPLICATES,
        "o_month FROM {result} WHERE o_orderkey < 3",
        [("2024-01",), ("2024-02",), (None,)],
    ),
    "line_amounts": (
        SINGLE_ORDER_TABLES,
        "gross_amount, net_amount FROM {result}",
        [(10.0, 9.0), (None, 0.0), (3.0, 3.0)],
    ),
    "median_discount_per_order": (
        SINGLE_ORDER_TABLES,
        "* FROM {result}",
        [(1, 0.1), (None, None)],
    ),
    "delivery_days_per_order": (
        SINGLE_ORDER_TABLES,
        "* FROM {result}",
        [(1, 1.5), (None, None)],
    ),
    "order_values_by_key": (
        SINGLE_ORDER_TABLES,
        "* FROM {result}",
        [(1, 2, 10.0), (None, 0, 3.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    def assert_job_output(job: str) -> None:
        tables, query_fragment, expected = CASES[job]
        lake = write_lake(tmp_path_factory.mktemp(job), tables, files=2)
        assert_rows_equal(
            spark.sql(f"SELECT {query_fragment}", result=run_job(job, spark, lake)),
            expected,
        )

    yield from submit_selected_tests(
        request, {test_job_gives_the_rows_worked_out_by_hand: assert_job_output}
    )


@pytest.mark.parametrize("job", CASES)
def test_job_gives_the_rows_worked_out_by_hand(job, results, request):
    results[request.node.name].result()

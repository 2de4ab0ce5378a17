"""The orders report: orders by month, customer nation and priority.

Each order row counts once per matching customer row. To avoid join fan-out, customer rows are
pre-aggregated and their count is used as the order's weight.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from cratebook.functions.dates import month_key, month_start
from cratebook.functions.money import money_sum
from cratebook.operators.joins import lookup_join
from cratebook.sources.dimensions import with_nation

GROUP_COLUMNS = ("O_MONTH", "N_NAME", "O_ORDERPRIORITY")
# Maps each count column to its status code: F = finished, O = open, P = partly finished.
STATUS_COUNTS = {"f_order_status": "F", "o_order_status": "O", "p_order_status": "P"}
TOTALS_COLUMNS = """O_MONTH string, N_NAME string, O_ORDERPRIORITY string, orders_count bigint, priced_count bigint,
    sum_order_price double, min_order_price double, max_order_price double, f_order_status bigint,
    o_order_status bigint, p_order_status bigint"""


def count_customer_rows(customers: DataFrame) -> DataFrame:
    """Count rows per ``c_custkey`` and ``c_nationkey`` as ``customer_rows``."""
    return customers.groupBy("c_custkey", "c_nationkey").agg(
        expr("count(*) AS customer_rows")
    )


def aggregate_order_totals(
    orders: DataFrame, customer_counts: DataFrame, nations: DataFrame
) -> DataFrame:
    """Compute the report's partial aggregates, which :func:`merge_totals` can combine across batches."""
    enriched_df = with_nation(
        lookup_join(orders, customer_counts, {"o_custkey": "c_custkey"}),
        "c_nationkey",
        nations,
    )
    weight = "coalesce(customer_rows, 1)"
    totals_df = enriched_df.groupBy(
        month_start("o_orderdate").alias("O_MONTH"),
        col("n_name").alias("N_NAME"),
        col("o_orderpriority").alias("O_ORDERPRIORITY"),
    ).agg(
        expr(f"sum({weight}) AS orders_count"),
        expr(f"sum({weight}) FILTER (WHERE o_totalprice IS NOT NULL) AS priced_count"),
        money_sum(expr(f"o_totalprice * {weight}")).alias("sum_order_price"),
        expr("min(o_totalprice) AS min_order_price"),
        expr("max(o_totalprice) AS max_order_price"),
        *(
            expr(f"sum(if(o_orderstatus = '{code}', {weight}, 0)) AS {name}")
            for name, code in STATUS_COUNTS.items()
        ),
    )
    # Date formatting is expensive, so apply it per group rather than per order.
    return totals_df.withColumn("O_MONTH", month_key("O_MONTH"))


def merge_totals(totals_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates from :func:`aggregate_order_totals` across batches."""
    return totals_df.groupBy(*GROUP_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("orders_count", "priced_count", *STATUS_COUNTS)
        ),
        money_sum("sum_order_price").alias("sum_order_price"),
        F.min("min_order_price").alias("min_order_price"),
        F.max("max_order_price").alias("max_order_price"),
    )


def build_report_from_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.select(
        *GROUP_COLUMNS,
        "orders_count",
        try_divide("sum_order_price", "priced_count").alias("avg_order_price"),
        "sum_order_price",
        "min_order_price",
        "max_order_price",
        *STATUS_COUNTS,
    )


def summarise_orders(
    orders: DataFrame, customers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Aggregate order counts, prices and statuses per group. An unmatched customer or nation gives a null nation."""
    return build_report_from_totals(
        aggregate_order_totals(orders, count_customer_rows(customers), nations)
    )

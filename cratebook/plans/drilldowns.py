"""Drill-down queries for checking a single metric without running a full report.

As in the reports, all raw rows are counted, including duplicates and superseded versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from cratebook.functions.codes import count_code
from cratebook.functions.dates import delivery_days, month_key
from cratebook.functions.medians import sketched_median
from cratebook.functions.money import money_sum, net_amount
from cratebook.operators.joins import lookup_join
from cratebook.plans.orders import STATUS_COUNTS
from cratebook.sources.dimensions import with_nation
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    SUPPLIER,
)


def orders_with_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join each order row to every nation and segment of its customer, with its weight in ``times_counted``."""
    raw = RawLayer(spark, raw_dir)
    customer_counts_df = (
        raw.read(CUSTOMER).groupBy("c_custkey", "c_nationkey", "c_mktsegment").count()
    )
    return lookup_join(
        raw.read(ORDERS), customer_counts_df, {"o_custkey": "c_custkey"}
    ).selectExpr(
        "o_orderkey",
        "o_custkey",
        "o_totalprice",
        "c_nationkey",
        "c_mktsegment",
        "coalesce(count, 1) AS times_counted",
    )


def offers_with_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Join each offer row to every matching parts report group, with its weight in ``times_counted``."""
    raw = RawLayer(spark, raw_dir)
    part_counts_df = (
        raw.read(PART)
        .groupBy("p_partkey", "p_type", "p_container")
        .agg(count("*").alias("part_rows"))
    )
    supplier_counts_df = (
        with_nation(raw.read(SUPPLIER), "s_nationkey", raw.read(NATION))
        .groupBy("s_suppkey", "n_name")
        .agg(count("*").alias("supplier_rows"))
    )
    offers_df = lookup_join(
        raw.read(PARTSUPP), part_counts_df, {"ps_partkey": "p_partkey"}
    )
    weight = expr(
        "coalesce(part_rows, 1) * coalesce(supplier_rows, 1) AS times_counted"
    )
    return lookup_join(
        offers_df, supplier_counts_df, {"ps_suppkey": "s_suppkey"}
    ).select(*PARTSUPP.key, "ps_supplycost", "n_name", "p_type", "p_container", weight)


def order_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count order rows and their non-null customer keys, prices and dates per priority."""
    count_cols = {
        "order_rows": "*",
        "with_customer": "o_custkey",
        "with_price": "o_totalprice",
        "with_date": "o_orderdate",
    }
    orders_df = RawLayer(spark, raw_dir).read(ORDERS)
    return orders_df.groupBy("o_orderpriority").agg(
        *(count(column).alias(name) for name, column in count_cols.items())
    )


def customers_per_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count customer rows and distinct customers per market segment."""
    by_segment = RawLayer(spark, raw_dir).read(CUSTOMER).groupBy("c_mktsegment")
    return by_segment.agg(
        count("*").alias("customer_rows"),
        count_distinct("c_custkey").alias("customers"),
    )


def prices_per_priority(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the total, mean, minimum and maximum order price per priority."""
    agg_funcs = {"sum": money_sum, "avg": avg, "min": F.min, "max": F.max}
    by_priority = RawLayer(spark, raw_dir).read(ORDERS).groupBy("o_orderpriority")
    return by_priority.agg(
        *(
            agg_func("o_totalprice").alias(f"{name}_order_price")
            for name, agg_func in agg_funcs.items()
        )
    )


def statuses_per_priority(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count order rows per priority, in total and by status (finished, open, partly finished)."""
    by_priority = RawLayer(spark, raw_dir).read(ORDERS).groupBy("o_orderpriority")
    status_counts = (
        count_code("o_orderstatus", status).alias(name)
        for name, status in STATUS_COUNTS.items()
    )
    return by_priority.agg(count("*").alias("order_rows"), *status_counts)


def order_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the reporting month of each order row."""
    orders_df = RawLayer(spark, raw_dir).read(ORDERS)
    return orders_df.select(
        "o_orderkey", "o_orderdate", month_key("o_orderdate").alias("o_month")
    )


def line_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the price of each line item row before and after discount."""
    lines_df = RawLayer(spark, raw_dir).read(LINEITEM)
    return lines_df.select(
        *LINEITEM.key,
        col("l_extendedprice").alias("gross_amount"),
        net_amount().alias("net_amount"),
    )


def median_discount_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the median line item discount per order."""
    lines_df = RawLayer(spark, raw_dir).read(LINEITEM)
    return lines_df.groupBy("l_orderkey").agg(
        sketched_median("l_discount").alias("median_discount")
    )


def delivery_days_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the mean number of days from shipping to receipt per order."""
    by_order = RawLayer(spark, raw_dir).read(LINEITEM).groupBy("l_orderkey")
    return by_order.agg(avg(delivery_days()).alias("delivery_days"))


def order_values_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each order's line item count and gross value, sorted by order key ascending, nulls first."""
    by_order = RawLayer(spark, raw_dir).read(LINEITEM).groupBy("l_orderkey")
    totals_df = by_order.agg(
        count("l_orderkey").alias("line_rows"),
        money_sum("l_extendedprice").alias("sum_extendprice"),
    )
    return totals_df.orderBy("l_orderkey")

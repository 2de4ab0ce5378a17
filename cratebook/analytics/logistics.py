"""Logistics analytics: fulfilment, trade flows, delivery times and goods in transit. Line items are deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    every,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    year,
)

from cratebook.functions.codes import normalize_code, is_returned
from cratebook.functions.dates import delivery_days, month_key
from cratebook.functions.money import (
    from_cents,
    money_sum,
    net_amount,
    to_decimal_cents,
)
from cratebook.operators.joins import lookup_join, with_group_totals
from cratebook.operators.ordered import next_non_null, running_sum, sliced_window
from cratebook.operators.quantiles import (
    percentile,
    values_at_ranks,
    with_cumulative_counts,
)
from cratebook.sources.dimensions import get_customer_nations, get_supplier_nations
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS
from cratebook.workspace import materialize


def order_fulfilment_by_priority(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report complete and on-time order counts and mean completion time by month and priority.

    An order is complete if it has lines and all are received, and on time if none arrived after its
    commit date. Completion time is the number of days from the order date to the last receipt.
    """
    raw = RawLayer(spark, raw_dir)
    completed_orders = (
        raw.current(LINEITEM, "l_receiptdate", "l_commitdate")
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            every(isnotnull("l_receiptdate")).alias("is_complete"),
            count_if(col("l_receiptdate") > col("l_commitdate")).alias("late_lines"),
            F.max("l_receiptdate").alias("completed_on"),
        )
        .filter("is_complete")
    )
    return (
        raw.current(ORDERS, "o_orderdate", "o_orderpriority")
        .join(completed_orders, "o_orderkey", "left")
        .groupBy(month_key("o_orderdate").alias("o_month"), "o_orderpriority")
        .agg(
            count("*").alias("orders_count"),
            count("completed_on").alias("complete_orders"),
            count_if(col("late_lines") == 0).alias("on_time_orders"),
            avg(datediff("completed_on", "o_orderdate")).alias("mean_days_to_complete"),
        )
    )


def nation_trade_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute yearly shipped value and delivery time between supplier nations and customer nations.

    Shipped lines with an unknown supplier, order, customer or nation are grouped under a null nation.
    """
    raw = RawLayer(spark, raw_dir)
    lines = raw.current(
        LINEITEM,
        "l_suppkey",
        ship_year=year("l_shipdate"),
        net=net_amount(),
        days=delivery_days(),
    )
    # Each order has one customer, so counting these rows gives the distinct orders per trade flow.
    shipments = (
        lookup_join(
            lines.filter("ship_year IS NOT NULL"),
            get_supplier_nations(raw),
            {"l_suppkey": "s_suppkey"},
        )
        .groupBy("l_orderkey", col("n_name").alias("supplier_nation"), "ship_year")
        .agg(
            count("*").alias("lines"),
            money_sum("net", places=4).alias("net"),
            F.sum("days").alias("days"),
            count("days").alias("received"),
        )
    )
    order_nations = lookup_join(
        raw.current(ORDERS, "o_custkey"),
        get_customer_nations(raw),
        {"o_custkey": "c_custkey"},
    )
    return (
        shipments.join(order_nations, expr("l_orderkey = o_orderkey"), "left")
        .groupBy("supplier_nation", col("n_name").alias("customer_nation"), "ship_year")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("orders_count"),
            money_sum("net", places=4).alias("net_revenue"),
            try_divide(F.sum("days"), F.sum("received")).alias("mean_delivery_days"),
        )
    )


def supplier_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report each supplier's volume, delivery time, on-time rate and return rate, plus its nation's on-time rate.

    Rates are computed over received lines; the on-time rate only counts those with a commit date. Rates
    are null for suppliers with no qualifying lines.
    """
    raw = RawLayer(spark, raw_dir)
    lines = raw.current(
        LINEITEM,
        "l_suppkey",
        days=delivery_days(),
        is_on_time=col("l_receiptdate") <= col("l_commitdate"),
        is_received=isnotnull("l_receiptdate"),
        is_returned=is_returned(),
    )
    delivery_stats = lines.groupBy(col("l_suppkey").alias("s_suppkey")).agg(
        count("*").alias("line_count"),
        count_if("is_received").alias("received_lines"),
        avg("days").alias("mean_delivery_days"),
        count("is_on_time").alias("promised"),
        count_if("is_on_time").alias("on_time"),
        expr("count_if(is_received AND is_returned) AS returned"),
    )
    count_cols = ["line_count", "received_lines"]
    suppliers = materialize(
        get_supplier_nations(raw)
        .join(delivery_stats, "s_suppkey", "left")
        .fillna(0, count_cols)
    )
    pooled_rate = try_divide(F.sum("on_time"), F.sum("promised"))
    return with_group_totals(
        suppliers, ["n_name"], nation_on_time_rate=pooled_rate
    ).select(
        "s_suppkey",
        "n_name",
        *count_cols,
        "mean_delivery_days",
        try_divide("on_time", "promised").alias("on_time_rate"),
        try_divide("returned", "received_lines").alias("return_rate"),
        "nation_on_time_rate",
    )


def delivery_days_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute exact delivery-time percentiles by ship mode and year, for use in setting commit dates.

    Ship mode codes are normalized. Lines with no receipt date, or with one earlier than the ship date,
    are excluded.
    """
    group_cols = ["ship_mode", "ship_year"]
    histogram = (
        RawLayer(spark, raw_dir)
        .current(LINEITEM, "l_shipmode", "l_shipdate", "l_receiptdate")
        .select(normalize_code("l_shipmode"), year("l_shipdate"), delivery_days())
        .toDF(*group_cols, "days")
        .filter("days >= 0")
        .groupBy(*group_cols, "days")
        .agg(count("*").alias("weight"))
    )
    return (
        with_cumulative_counts(histogram, group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            F.sum("weight").alias("line_count"),
            expr("sum(days * weight) / sum(weight) AS mean_days"),
            *values_at_ranks(
                "days",
                {f"p{percent}_days": percentile(percent) for percent in (50, 90, 99)},
            ),
            F.max("days").alias("max_days"),
        )
    )


def goods_in_transit_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the daily count and value of lines that have shipped but not yet been received.

    Uses a running sum over ship and receipt events, so the cost does not grow with transit time.
    """
    lines = RawLayer(spark, raw_dir).current(
        LINEITEM, "l_shipdate", "l_receiptdate", "l_extendedprice"
    )
    value_cents = coalesce(to_decimal_cents("l_extendedprice"), lit(0))

    def build_event(date_col: str, sign: int) -> Column:
        return struct(
            col(date_col).alias("day"),
            lit(sign).alias("sign"),
            (value_cents * sign).alias("cents"),
        )

    daily_deltas = (
        lines.filter("l_shipdate <= coalesce(l_receiptdate, l_shipdate)")
        .select(
            inline(
                array(build_event("l_shipdate", 1), build_event("l_receiptdate", -1))
            )
        )
        .filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("count_if(sign > 0) shipped"),
            expr("count_if(sign < 0) received"),
            F.sum("cents").alias("cents"),
        )
    )
    balances = sliced_window(
        daily_deltas,
        group=[],
        order=["day"],
        transit_lines=running_sum(col("shipped") - col("received")),
        transit_cents=running_sum(col("cents")),
        quiet_until=next_non_null(date_sub("day", 1)),
    )
    return balances.withColumn(
        "calendar_day", explode(sequence("day", coalesce("quiet_until", "day")))
    ).select(
        "calendar_day",
        expr("if(calendar_day = day, shipped, 0) AS shipped_lines"),
        expr("if(calendar_day = day, received, 0) AS received_lines"),
        "transit_lines",
        from_cents("transit_cents").alias("transit_value"),
    )

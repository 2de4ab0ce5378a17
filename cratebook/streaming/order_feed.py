"""Streaming jobs for orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    datediff,
    every,
    explode,
    when,
)

from cratebook.functions.dates import period_index
from cratebook.marts.reports import ORDERS_MART
from cratebook.operators.joins import lookup_join
from cratebook.operators.unions import union_all
from cratebook.plans.orders import (
    TOTALS_COLUMNS,
    count_customer_rows,
    merge_totals,
    aggregate_order_totals,
    build_report_from_totals,
)
from cratebook.sinks.buckets import key_bucket
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sources.tables import CUSTOMER, LINEITEM, NATION, ORDERS
from cratebook.streaming.history import append_and_load_history
from cratebook.streaming.job import StreamJob
from cratebook.workspace import materialize

SHIPPING_DEADLINE_DAYS = 30
BURST_GAP_DAYS = 3
BURST_BUCKET_DAYS = 64


def stream_orders_report(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Incrementally maintain the orders report in the ``orders_live`` table as order files arrive.

    Each batch is aggregated separately and merged into the stored totals, so no order is read twice.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_orders_report")
    totals = job.log("totals", TOTALS_COLUMNS)
    mart = job.log("mart", ORDERS_MART.columns)
    table = ExternalTable(spark, schema, "orders_live")
    customer_counts = materialize(count_customer_rows(job.raw.read(CUSTOMER)))
    nations = job.raw.read(NATION)

    def process_batch(batch_id: int, orders: DataFrame) -> None:
        batch_totals = aggregate_order_totals(orders, customer_counts, nations)
        totals.replace(
            batch_id,
            merge_totals(batch_totals.unionByName(totals.read(before=batch_id))),
        )
        table.serve(
            mart.replace(batch_id, build_report_from_totals(totals.read())),
            ORDERS_MART.row_type,
        )

    job.run(
        job.arrivals(
            ORDERS,
            "o_custkey",
            "o_orderdate",
            "o_orderpriority",
            "o_orderstatus",
            "o_totalprice",
        ),
        process_batch,
    )
    # A session-scoped catalog loses the table on restart, and without new files no batch re-registers it.
    if not table.exists() and (version_dirs := mart.folders()):
        table.serve(version_dirs[0], ORDERS_MART.row_type)
    return mart.read()


def _shipping_period(date_column: str) -> Column:
    """Return a date's period index, using periods of ``SHIPPING_DEADLINE_DAYS`` days."""
    return period_index(date_column, SHIPPING_DEADLINE_DAYS)


def match_shipments(events: DataFrame) -> DataFrame:
    """For each order key and date in ``events``, count the line items shipped between that date and the deadline."""
    orders = events.select("o_orderkey", "o_orderdate").dropna().distinct()
    lineitems = events.select(
        "o_orderkey",
        "l_linenumber",
        "l_shipdate",
        _shipping_period("l_shipdate").alias("period"),
    ).dropna()
    # The deadline falls in the next period. Binning the range join limits fan-out when an order has many dates.
    candidate_periods = explode(
        array(_shipping_period("o_orderdate"), _shipping_period("o_orderdate") + 1)
    )
    candidates = lookup_join(
        lineitems,
        orders.withColumn("period", candidate_periods),
        ["o_orderkey", "period"],
        "inner",
    )
    matches = candidates.filter(
        datediff("l_shipdate", "o_orderdate").between(0, SHIPPING_DEADLINE_DAYS)
    )
    return (
        union_all([matches, orders])
        .groupBy("o_orderkey", "o_orderdate")
        .agg(
            count_distinct("l_linenumber").alias("shipped_lines"),
            F.min("l_shipdate").alias("first_shipdate"),
        )
    )


def stream_order_shipment_match(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the order and line item streams, and flag orders with no shipment within 30 days.

    The event-time clock is the latest ship date seen. An order's ``state`` is derived from it at read
    time, so advancing the clock does not rewrite any rows.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_order_shipment_match")
    event_schema = (
        "o_orderkey bigint, o_orderdate date, l_linenumber int, l_shipdate date"
    )
    match_schema = (
        "o_orderkey bigint, o_orderdate date, shipped_lines bigint, first_shipdate date"
    )
    history = job.buckets("events", event_schema, key_bucket("o_orderkey"))
    matches = job.buckets("matches", match_schema, history.bucket)
    event_clock = job.log("clock", "l_shipdate date")

    def process_batch(batch_id: int, events: DataFrame) -> None:
        history_df, keys, buckets = append_and_load_history(
            history, batch_id, events, "o_orderkey"
        )
        matches.upsert(batch_id, match_shipments(history_df), keys, buckets)
        ship_dates = event_clock.read(before=batch_id).union(
            events.select("l_shipdate")
        )
        event_clock.replace(
            batch_id, ship_dates.agg(F.max("l_shipdate").alias("l_shipdate"))
        )

    orders = job.arrivals(ORDERS, "o_orderkey", "o_orderdate").dropna()
    lineitems = job.arrivals(LINEITEM, *LINEITEM.key, "l_shipdate").filter(
        "l_shipdate IS NOT NULL"
    )
    job.run(
        union_all([orders, lineitems.withColumnRenamed("l_orderkey", "o_orderkey")]),
        process_batch,
    )

    days_since_order = datediff(event_clock.read().scalar(), "o_orderdate")
    state = when(col("shipped_lines") > 0, "shipped").when(
        days_since_order > SHIPPING_DEADLINE_DAYS, "overdue"
    )
    return matches.read().withColumn("state", state.otherwise("waiting"))


def merge_bursts(intervals: DataFrame, *partition_columns: str) -> DataFrame:
    """Merge each customer's order date intervals that overlap or are at most ``BURST_GAP_DAYS`` apart."""
    window = Window.partitionBy("o_custkey", *partition_columns).orderBy(
        "first_day", "last_day"
    )
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", datediff("first_day", previous_max_end) > BURST_GAP_DAYS
        )
        .withColumn("burst", count_if("after_gap").over(window))
        .groupBy("o_custkey", *partition_columns, "burst")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("orders_count").alias("orders_count"),
        )
        .drop(*partition_columns, "burst")
    )


def stream_order_bursts(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's orders into bursts separated by inactivity gaps.

    Orders and bursts are bucketed by period. Each batch is deduplicated against the orders stored for its
    periods, and the new order dates are merged into those periods' bursts. Bursts that span periods are
    merged at read time. A customer has at most one row per day in any window partition.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_order_bursts")
    event_schema = "o_custkey bigint, o_orderkey bigint, o_orderdate date"
    burst_schema = (
        "o_custkey bigint, first_day date, last_day date, orders_count bigint"
    )
    history = job.buckets(
        "events", event_schema, period_index("o_orderdate", BURST_BUCKET_DAYS)
    )
    bursts = job.buckets(
        "bursts", burst_schema, period_index("first_day", BURST_BUCKET_DAYS)
    )

    def process_batch(batch_id: int, events: DataFrame) -> None:
        history_df, _, periods = append_and_load_history(
            history, batch_id, events, *events.columns
        )
        new_orders = (
            history_df.groupBy(*events.columns)
            .agg(every("is_arrival").alias("is_new"))
            .filter("is_new")
        )
        daily_counts = new_orders.groupBy("o_custkey", "o_orderdate").count()
        intervals = bursts.read(periods, before=batch_id).unionByName(
            daily_counts.selectExpr(
                "o_custkey",
                "o_orderdate AS first_day",
                "o_orderdate AS last_day",
                "count AS orders_count",
            )
        )
        bursts.replace(
            batch_id,
            merge_bursts(intervals.withColumn("period", bursts.bucket), "period"),
        )

    job.run(
        job.arrivals(ORDERS, "o_custkey", "o_orderkey", "o_orderdate").dropna(),
        process_batch,
    )
    return merge_bursts(bursts.read())

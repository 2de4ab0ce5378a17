"""Reconcile orders against their line items and the mart, and measure their arrival lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    min_by,
    to_date,
    when,
)

from cratebook.functions.dates import month_key
from cratebook.functions.money import money_sum_or_zero, to_decimal_cents
from cratebook.marts.reports import ORDERS_MART
from cratebook.operators.quantiles import (
    percentile,
    values_at_ranks,
    with_cumulative_counts,
)
from cratebook.operators.unions import union_all
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS
from cratebook.workspace import resolve_output_dir

# Multiplying a price by two rates, each in hundredths, gives an integer number of millionths.
MILLIONTHS_PER_CENT = 10_000


def order_line_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile each order's header total (with a one-cent tolerance) and status against its line items.

    ``finding`` is the first match among no_header, no_lines, unpriced, total and status, defaulting to
    ok. The expected status is F if all line items are finished, O if none are, and P otherwise.
    """
    raw = RawLayer(spark, raw_dir)
    lines_df = raw.current(
        LINEITEM,
        "l_extendedprice",
        "l_discount",
        "l_tax",
        is_finished=col("l_linestatus") == "F",
    )
    charge = (
        to_decimal_cents("l_extendedprice")
        * (100 - to_decimal_cents("l_discount"))
        * (100 + to_decimal_cents("l_tax"))
    )
    line_totals_df = (
        lines_df.fillna(0, ["l_discount", "l_tax"])
        .groupBy(col("l_orderkey").alias("orderkey"))
        .agg(
            count("*").alias("line_count"),
            count_if("is_finished").alias("finished"),
            F.sum(charge).alias("charged"),
        )
    )
    headers_df = raw.current(ORDERS, "o_totalprice", "o_orderstatus").withColumn(
        "orderkey", col("o_orderkey")
    )

    total_diff = F.abs(
        to_decimal_cents("o_totalprice") * MILLIONTHS_PER_CENT - col("charged")
    )
    expected_status = expr(
        "CASE finished WHEN line_count THEN 'F' WHEN 0 THEN 'O' ELSE 'P' END"
    )
    finding = (
        when(isnull("o_orderkey"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(total_diff.isNull(), "unpriced")
        .when(total_diff > MILLIONTHS_PER_CENT, "total")
        .when(~expected_status.eqNullSafe(col("o_orderstatus")), "status")
        .otherwise("ok")
    )
    return headers_df.join(line_totals_df, "orderkey", "full").select(
        "orderkey",
        coalesce("line_count", lit(0)).alias("line_count"),
        col("o_totalprice").alias("header_total"),
        (col("charged").cast("double") / (100 * MILLIONTHS_PER_CENT)).alias(
            "line_total"
        ),
        finding.alias("finding"),
    )


def orders_mart_reconciliation(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Publish the orders mart and reconcile it against the raw orders by month.

    Duplicate order rows account for the increase from ``current`` to ``raw``, and duplicate customer
    rows for the increase from ``raw`` to ``mart``.
    """
    raw = RawLayer(spark, raw_dir)

    def select_measures(orders_df: DataFrame) -> DataFrame:
        return orders_df.select(month_key("o_orderdate"), lit(1), "o_totalprice")

    sources = {
        "current": select_measures(raw.current(ORDERS, "o_orderdate", "o_totalprice")),
        "raw": select_measures(raw.read(ORDERS)),
        "mart": ORDERS_MART.publish(
            raw, resolve_output_dir(spark, out_dir), schema
        ).select("O_MONTH", "orders_count", "sum_order_price"),
    }
    agg_exprs = []
    for source in sources:
        agg_exprs.append(
            coalesce(F.sum(f"{source}_count"), lit(0)).alias(f"{source}_count")
        )
        agg_exprs.append(
            money_sum_or_zero(f"{source}_amount").alias(f"{source}_amount")
        )
    combined_df = union_all(
        df.toDF("o_month", f"{source}_count", f"{source}_amount")
        for source, df in sources.items()
    )
    return combined_df.groupBy("o_month").agg(*agg_exprs)


def late_arrival_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measure the lag in days from order date to first ingestion, per order month.

    This shows how long after month end a report can be considered final.
    """
    first_loads_df = (
        RawLayer(spark, raw_dir)
        .read(ORDERS)
        .groupBy("o_orderkey")
        .agg(
            min_by("o_orderdate", "o_loaded_at").alias("ordered"),
            to_date(F.min("o_loaded_at")).alias("landed"),
        )
    )
    lag_counts_df = (
        first_loads_df.filter("ordered IS NOT NULL")
        .groupBy(
            month_key("ordered").alias("o_month"),
            datediff("landed", "ordered").alias("lag"),
        )
        .agg(count("*").alias("weight"))
    )
    shares = (
        expr(f"sum(if(lag <= {days}, weight, 0)) / sum(weight) AS share_within_{days}")
        for days in (30, 90)
    )
    return (
        with_cumulative_counts(lag_counts_df, ["o_month"], "lag")
        .groupBy("o_month")
        .agg(
            F.sum("weight").alias("orders_count"),
            *values_at_ranks(
                "lag", {"median_lag": percentile(50), "p95_lag": percentile(95)}
            ),
            F.max("lag").alias("max_lag"),
            *shares,
        )
    )

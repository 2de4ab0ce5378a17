"""Customer analytics: order activity, retention, balance rankings and account matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    count,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    trim,
    when,
)

from cratebook import files
from cratebook.functions.dates import month_key, month_start, calendar_months_between
from cratebook.functions.money import money_sum, money_sum_or_zero
from cratebook.operators.components import assign_connected_components
from cratebook.operators.joins import lookup_join, with_group_totals
from cratebook.operators.ordered import group_sum, running_sum, sliced_window
from cratebook.sinks.folders import replace_folder
from cratebook.sources.dimensions import get_customer_nations
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, ORDERS
from cratebook.workspace import materialize, resolve_output_dir

OPEN_STATUSES = ("O", "P")
MIN_PHONE_DIGITS = 7
# 2**15 registers give distinct counts a standard error of 0.6%.
SKETCH_PRECISION = 15


def customer_order_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return order count, spend, open value, recency and longest gap per customer, including those with no orders.

    ``open_value`` covers open and partially fulfilled orders. ``days_idle`` is measured from the customer's
    last order to the latest order in the dataset, so it does not depend on the run date.
    """
    raw = RawLayer(spark, raw_dir)
    open_price = when(col("o_orderstatus").isin(*OPEN_STATUSES), col("o_totalprice"))
    prev_order_date = lag("day").over(Window.partitionBy("c_custkey").orderBy("day"))
    # Pre-aggregate by customer and day so that each window partition has at most one row per day.
    order_stats = materialize(
        raw.current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice", open=open_price)
        .groupBy(col("o_custkey").alias("c_custkey"), col("o_orderdate").alias("day"))
        .agg(
            count("*").alias("orders"),
            money_sum("o_totalprice").alias("paid"),
            money_sum("open").alias("open"),
        )
        .withColumn("gap", datediff("day", prev_order_date))
        .groupBy("c_custkey")
        .agg(
            F.sum("orders").alias("orders_count"),
            money_sum("paid").alias("spend"),
            money_sum("open").alias("open_value"),
            F.min("day").alias("first_order"),
            F.max("day").alias("last_order"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    total_cols = ["orders_count", "spend", "open_value"]
    days_idle = datediff(
        order_stats.agg(F.max("last_order")).scalar(), "last_order"
    ).alias("days_idle")
    return (
        raw.current(CUSTOMER, "c_acctbal")
        .join(order_stats, "c_custkey", "left")
        .fillna(0, total_cols)
        .select(
            "c_custkey",
            "c_acctbal",
            *total_cols,
            "first_order",
            "last_order",
            days_idle,
            "longest_gap_days"
        )
    )


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly customer retention for each first-order cohort.

    Customers are assigned to a cohort by the month of their first dated order. ``retention`` is the share
    of the cohort that ordered ``months_since`` months later; months with no orders are omitted.
    """
    cohort_activity = (
        RawLayer(spark, raw_dir)
        .current(ORDERS, "o_custkey", "o_orderdate", "o_totalprice")
        .dropna(subset=["o_custkey", "o_orderdate"])
        .groupBy("o_custkey", month_start("o_orderdate").alias("month"))
        .agg(money_sum("o_totalprice").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("o_custkey")))
        .groupBy(
            month_key("cohort").alias("cohort_month"),
            calendar_months_between("month", "cohort").alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    # Every customer in a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def customer_balance_ranks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank customers by ascending balance, overall and within their segment, and bucket them into deciles.

    Ties share the same rank and decile. Customers with a null balance are excluded.
    """
    customers = RawLayer(spark, raw_dir).current(CUSTOMER, "c_mktsegment", "c_acctbal")
    customers = materialize(customers.filter("c_acctbal IS NOT NULL"))

    def rank_balances(group_cols: list[str], rank_col: str) -> DataFrame:
        ties = col("count")
        balances = customers.groupBy(*group_cols, "c_acctbal").count()
        counts = sliced_window(
            balances,
            group_cols,
            ["c_acctbal"],
            counted=running_sum(ties),
            ranked=group_sum(ties),
        )
        return counts.select(
            *group_cols,
            "c_acctbal",
            "ranked",
            (col("counted") - ties + 1).alias(rank_col)
        )

    segment_ranks = rank_balances(["c_mktsegment"], "segment_rank").drop("ranked")
    ranked = lookup_join(customers, rank_balances([], "overall_rank"), "c_acctbal")
    ranked = lookup_join(
        ranked, segment_ranks, ["c_mktsegment", "c_acctbal"], null_safe=True
    )
    return ranked.withColumn(
        "decile", expr("int(10 * (overall_rank - 1) div ranked) + 1")
    ).drop("ranked")


def customer_account_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by phone or address, so that companies can be counted.

    Phone numbers are matched on digits only, and those that are too short are ignored as placeholders.
    Addresses are trimmed and matched case-insensitively. The group id is the group's smallest customer key.
    """
    phone_digits = regexp_replace("c_phone", "[^0-9]", "")
    address = lower(trim("c_address"))
    match_keys = array(
        when(
            length(phone_digits) >= MIN_PHONE_DIGITS,
            concat(lit("phone:"), phone_digits),
        ),
        when(address != "", concat(lit("address:"), address)),
    )
    accounts = RawLayer(spark, raw_dir).current(CUSTOMER, "c_phone", "c_address")
    edges = materialize(
        accounts.select("c_custkey", explode(match_keys).alias("contact"))
    )
    groups = assign_connected_components(edges, "c_custkey", "contact")
    return with_group_totals(groups, ["group_id"], group_size=count("*"))


def build_customer_sketches(raw: RawLayer) -> DataFrame:
    """Return the ``order_rows`` count and a HyperLogLog customer sketch (``buyers``) per nation and month."""
    orders = (
        raw.read(ORDERS)
        .select("o_custkey", month_start("o_orderdate").alias("month"))
        .dropna()
    )
    return (
        lookup_join(orders, get_customer_nations(raw), {"o_custkey": "c_custkey"})
        .groupBy("n_name", "month")
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("o_custkey", SKETCH_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_customers(
    sketches: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Estimate each nation's distinct ``customers`` over a range of ``yyyy-MM`` months from stored sketches."""
    in_range = sketches.filter(month_key("month").between(start_month, end_month))
    return in_range.groupBy("n_name").agg(
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers")
    )


def approx_active_customers(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct customers with orders per nation, for each month and its trailing 12 months.

    The monthly sketches are written to ``buyer_sketches`` for reuse by :func:`estimate_distinct_customers`.
    """
    sketch_dir = files.join(resolve_output_dir(spark, out_dir), "buyer_sketches")
    sketches = replace_folder(
        build_customer_sketches(RawLayer(spark, raw_dir)), sketch_dir
    )
    is_report_month = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy("n_name", month_key(add_months("month", "age")).alias("o_month"))
        .agg(
            F.max(when(is_report_month, col("order_rows"))).alias("order_rows"),
            F.max(when(is_report_month, hll_sketch_estimate("buyers"))).alias(
                "customers_month"
            ),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_12_months"),
        )
        .filter("order_rows IS NOT NULL")
    )

"""Pricing analytics: trends in selling prices and supply costs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lag, lit, log, when

from cratebook.functions.dates import month_key
from cratebook.functions.money import money_sum, money_sum_or_zero, net_amount
from cratebook.operators.joins import lookup_join
from cratebook.operators.unions import union_all
from cratebook.operators.versions import get_latest_records
from cratebook.sources.dimensions import get_supplier_nations
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, PART, PARTSUPP
from cratebook.workspace import materialize


def revenue_bridge(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Decompose the year-over-year change in shipped revenue for each product type.

    For a product sold in both years, ``volume_effect`` is the change in units at the prior-year mean
    price, and ``price_effect`` is the remainder. Together with ``new_products`` revenue and the
    negative ``lost_products`` revenue, they reconcile ``prior_revenue`` to ``revenue``.

    If sales end before 31 December, the final year is flagged ``is_unfinished`` and compared with the same
    period of the prior year. The first year has no baseline, so only its revenue is reported.
    """
    raw = RawLayer(spark, raw_dir)
    daily = materialize(
        raw.current(LINEITEM, "l_partkey", "l_quantity", "l_shipdate", net=net_amount())
        .filter("l_partkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity > 0")
        .groupBy(col("l_partkey").alias("p_partkey"), col("l_shipdate").alias("day"))
        .agg(
            money_sum("l_quantity").alias("units"),
            money_sum("net", places=4).alias("net"),
        )
    )
    first_day, last_day = (
        lit(day).cast("date") for day in daily.agg(F.min("day"), F.max("day")).first()
    )
    # Shift a copy of the daily sales forward by 12 months to serve as the prior-year baseline.
    prior_year = daily.selectExpr(
        "p_partkey",
        "add_months(day, 12) AS day",
        "units AS old_units",
        "net AS old_net",
    )
    yoy_sales = (
        union_all([daily, prior_year.filter(col("day") <= last_day)])
        .groupBy("p_partkey", F.year("day").alias("ship_year"))
        .agg(
            *(
                money_sum(name, places=4).alias(name)
                for name in ("units", "net", "old_units", "old_net")
            )
        )
    )
    revenue_at_prior_price = "units * old_net / old_units"
    bridge_metrics = {
        "prior_revenue": money_sum_or_zero("old_net", places=4),
        "volume_effect": expr(f"coalesce(sum({revenue_at_prior_price} - old_net), 0)"),
        "price_effect": expr(f"coalesce(sum(net - {revenue_at_prior_price}), 0)"),
        "new_products": money_sum_or_zero(
            expr("if(old_net IS NULL, net, 0)"), places=4
        ),
        "lost_products": money_sum_or_zero(
            expr("if(net IS NULL, -old_net, 0)"), places=4
        ),
    }
    year = col("ship_year")
    return (
        lookup_join(yoy_sales, raw.current(PART, "p_type"), "p_partkey")
        .groupBy("p_type", "ship_year")
        .agg(
            *(
                when(year > F.year(first_day), metric).alias(name)
                for name, metric in bridge_metrics.items()
            ),
            money_sum_or_zero("net", places=4).alias("revenue"),
            (year == F.year(last_day + 1)).alias("is_unfinished"),
        )
    )


def supply_cost_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute a chained supply cost index (base 100) per supplier nation.

    An offer's monthly cost is the latest positive cost loaded that month, carried forward until the next.
    Each month with a load updates the index by the geometric mean change across all previously known
    offers, so a new offer does not affect the index, regardless of its cost.
    """
    raw = RawLayer(spark, raw_dir)
    offers = (
        raw.read(PARTSUPP)
        .filter("ps_supplycost > 0")
        .withColumn("load_month", month_key(PARTSUPP.loaded_at))
    )
    # Deduplicate by offer and month so that each window partition has at most one row per month.
    monthly_costs = get_latest_records(
        offers, [*PARTSUPP.key, "load_month"], PARTSUPP.loaded_at, ["ps_supplycost"]
    )
    prev_cost = lag("ps_supplycost").over(
        Window.partitionBy(*PARTSUPP.key).orderBy("load_month")
    )
    cost_changes = monthly_costs.withColumn(
        "log_change", log(col("ps_supplycost") / prev_cost)
    )
    monthly_stats = (
        lookup_join(
            cost_changes, get_supplier_nations(raw), {"ps_suppkey": "s_suppkey"}
        )
        .groupBy("n_name", "load_month")
        .agg(
            expr("count_if(log_change IS NULL) AS new_offers"),
            expr("count_if(log_change != 0) AS repriced_offers"),
            F.sum("log_change").alias("log_change"),
        )
    )
    cumulative_window = Window.partitionBy("n_name").orderBy("load_month")
    mean_log_change = expr("coalesce(log_change / nullif(known_offers, 0), 0)")
    return (
        monthly_stats.withColumn(
            "known_offers",
            F.sum("new_offers").over(cumulative_window) - col("new_offers"),
        )
        .withColumn(
            "cost_index", 100 * exp(F.sum(mean_log_change).over(cumulative_window))
        )
        .drop("log_change")
    )

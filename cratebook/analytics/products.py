"""Product analytics: sales, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    lit,
    size,
    sort_array,
    when,
)

from cratebook.functions.codes import is_returned
from cratebook.functions.money import (
    from_cents,
    money_sum,
    money_sum_or_zero,
    net_amount,
    to_decimal_cents,
)
from cratebook.operators.itemsets import Baskets
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import (
    group_sum,
    row_number,
    running_sum,
    sliced_window,
)
from cratebook.operators.quantiles import exact_quantiles, least_value, percentile
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, PART
from cratebook.workspace import materialize

# A product is in class A (or B) if higher-ranked products account for less than this percentage of total value.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def returns_by_type_container(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute return rates and returned value by product type and container.

    Only received lines are included. Returns are valued at the line's price after discount.
    """
    raw = RawLayer(spark, raw_dir)
    product_returns = (
        raw.current(
            LINEITEM,
            "l_partkey",
            "l_receiptdate",
            refund=when(is_returned(), net_amount()),
        )
        .filter("l_receiptdate IS NOT NULL")
        .groupBy(col("l_partkey").alias("p_partkey"))
        .agg(
            count("*").alias("received"),
            count("refund").alias("returned"),
            money_sum("refund", places=4).alias("value"),
        )
    )
    return (
        product_returns.join(
            raw.current(PART, "p_type", "p_container"), "p_partkey", "left"
        )
        .groupBy("p_type", "p_container")
        .agg(
            F.sum("received").alias("received_lines"),
            F.sum("returned").alias("returned_lines"),
            expr("sum(returned) / sum(received) AS return_rate"),
            expr("count(p_partkey) FILTER (WHERE returned > 0) AS returned_products"),
            money_sum_or_zero("value", places=4).alias("returned_value"),
        )
    )


def parts_abc_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classify all sold products as A, B or C by their cumulative share of ordered value.

    In descending order of value before discount, class A covers the first 80% and class B extends to 95%.
    """
    value_cents = col("cents")
    products = (
        RawLayer(spark, raw_dir)
        .current(LINEITEM, "l_partkey", "l_extendedprice")
        .filter("l_partkey IS NOT NULL AND l_extendedprice > 0")
        .groupBy("l_partkey")
        .agg(F.sum(to_decimal_cents("l_extendedprice")).alias("cents"))
        .withColumn("descending", -value_cents)
    )
    window_exprs = {
        "position": row_number(),
        "so_far": running_sum(value_cents),
        "total": group_sum(value_cents),
    }
    ranked = sliced_window(products, [], ["descending", "l_partkey"], **window_exprs)
    preceding = (col("so_far") - value_cents) * 100
    total = col("total")
    abc_class = (
        when(preceding < total * CLASS_A_PERCENT, "A")
        .when(preceding < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "l_partkey",
        from_cents(value_cents).alias("gross_value"),
        "position",
        expr("double(so_far) / double(total) AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def approx_line_value_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of line value per product type and overall, without deduplicating.

    Despite the name, the results are exact. Sketches accurate enough for the tail would all have to be merged
    in a single task for the overall total, whereas a second pass over the values is evenly distributed.
    """
    raw = RawLayer(spark, raw_dir)
    lines = raw.read(LINEITEM).filter("l_extendedprice IS NOT NULL")
    lines_with_type = lookup_join(
        lines, raw.current(PART, "p_type"), {"l_partkey": "p_partkey"}
    )
    histogram = materialize(
        lines_with_type.groupBy("p_type", "l_extendedprice").count()
    )
    rollup_expr = "stack(2, 'type', p_type, 'total', NULL) AS (level, p_type)"
    values = histogram.selectExpr(rollup_expr, "l_extendedprice", "count")
    percentiles = {f"p{percent}": percentile(percent) for percent in (50, 90, 99)}
    ranks = {"min_value": least_value, **percentiles, "max_value": percentile(100)}
    quantiles = exact_quantiles(
        values, ["level", "p_type"], "l_extendedprice", ranks, times="count"
    )
    # Emit the total row even if the input is empty.
    total_row = spark.tvf.explode(lit(["total"])).toDF("level")
    return quantiles.join(total_row, "level", "full").fillna(0, ["value_count"])


def parts_bought_together(
    spark: SparkSession, raw_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their confidence and lift.

    ``confidence`` is the share of the first product's orders that also contain the second. ``lift`` is the
    ratio of observed co-occurrence to that expected if the two were ordered independently.
    """
    baskets = Baskets(
        RawLayer(spark, raw_dir).read(LINEITEM), "l_orderkey", "l_partkey", min_baskets
    )
    confidence = col("support") / col("support_a")
    return baskets.frequent_pairs().select(
        col("item_a").alias("partkey_a"),
        col("item_b").alias("partkey_b"),
        col("support").alias("baskets_both"),
        col("support_a").alias("baskets_a"),
        col("support_b").alias("baskets_b"),
        confidence.alias("confidence"),
        (confidence * baskets.count() / col("support_b")).alias("lift"),
    )


def frequent_part_kits(
    spark: SparkSession, raw_dir: str, min_baskets: int = 15
) -> DataFrame:
    """Find candidate kits: itemsets of three or more products that co-occur in at least ``min_baskets`` orders.

    Non-maximal itemsets are included. There is no limit on order size, and each product counts once per order.
    """
    baskets = Baskets(
        RawLayer(spark, raw_dir).read(LINEITEM), "l_orderkey", "l_partkey", min_baskets
    )
    return baskets.larger_frequent_sets().select(
        array_join(sort_array("items").cast("array<string>"), ",").alias("partkeys"),
        size("items").alias("kit_size"),
        col("support").alias("baskets"),
    )

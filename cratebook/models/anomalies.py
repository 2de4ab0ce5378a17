"""Anomaly detection: rank orders by their deviation from the customer's baseline.

Each feature of an order is compared with the customer's median and quartiles, which are robust to outliers.
A baseline from a short history is unreliable, so it is shrunk towards that of the customer's market segment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, sqrt

from cratebook.functions.codes import normalize_code
from cratebook.functions.money import net_amount
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import row_number, sliced_window
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, LINEITEM, ORDERS
from cratebook.workspace import materialize, materialize_all

# All features are log-scaled. A missing feature, e.g. quantity for an order with no lines, is null and not scored.
FEATURES = {
    "total": "signum(o_totalprice) * log1p(abs(o_totalprice))",
    "line_count": "log1p(coalesce(lines, 0))",
    "quantity": "log1p(abs(units))",
    "discount": "log1p(abs(top_discount))",
    "header_vs_lines": "signum(o_totalprice) * log1p(abs(o_totalprice)) - signum(charged) * log1p(abs(charged))",
}
# Weight of the segment baseline, expressed as a number of the customer's own orders.
PRIOR_ORDERS = 5
# Lower bound on the spread, so differences of about 5% are never anomalous, however uniform the other orders are.
MIN_SPREAD = 0.05
# With this many orders or fewer, an outlier can itself be a quartile. Only additional orders count as history.
SMALL_SAMPLE_ORDERS = 4
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
# Z-score assigned to a null total, since such an order adds nothing to any mart.
MISSING_TOTAL_DEVIATION = 20.0


def build_order_features(raw: RawLayer) -> DataFrame:
    """Return one row per current order with its customer's ``segment`` and the :data:`FEATURES`."""
    line_aggregates = (
        raw.current(
            LINEITEM,
            "l_quantity",
            "l_discount",
            charge=net_amount() * expr("1 + coalesce(l_tax, 0)"),
        )
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            count("*").alias("lines"),
            F.sum("l_quantity").alias("units"),
            F.max("l_discount").alias("top_discount"),
            F.sum("charge").alias("charged"),
        )
    )
    orders = raw.current(ORDERS, "o_custkey", "o_totalprice").join(
        line_aggregates, "o_orderkey", "left"
    )
    return lookup_join(
        orders, raw.current(CUSTOMER, "c_mktsegment"), {"o_custkey": "c_custkey"}
    ).select(
        "o_orderkey",
        "o_custkey",
        "o_totalprice",
        normalize_code("c_mktsegment").alias("segment"),
        *(expr(formula).alias(name) for name, formula in FEATURES.items()),
    )


def _compute_baselines(orders: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute each feature's non-null count (``orders``), ``median`` and IQR-based ``spread`` per ``key``."""

    def build_baseline(feature: str) -> Column:
        quartiles = f"percentile_approx({feature}, array(0.25, 0.5, 0.75))"
        spread = f"({quartiles}[2] - {quartiles}[0]) / {IQR_PER_STDDEV}"
        return expr(
            f"struct(count({feature}) AS orders, {quartiles}[1] AS median, {spread} AS spread)"
        )

    return orders.groupBy(key).agg(
        *(build_baseline(feature).alias(f"{prefix}_{feature}") for feature in FEATURES)
    )


def _robust_z_score(feature: str) -> Column:
    """Return the z-score against the mixture of the customer and segment baselines, or 0 if the feature is null."""
    segment = col(f"segment_{feature}")
    customer = coalesce(f"own_{feature}", segment)
    effective_orders = greatest(customer.orders - SMALL_SAMPLE_ORDERS, lit(0))
    weight = effective_orders / (effective_orders + PRIOR_ORDERS)
    median_diff = customer.median - segment.median
    variance = weight * customer.spread**2 + (1 - weight) * (
        segment.spread**2 + weight * median_diff**2
    )
    z_score = (col(feature) - segment.median - weight * median_diff) / greatest(
        sqrt(variance), lit(MIN_SPREAD)
    )
    return coalesce(z_score, lit(0.0))


def score_orders(orders: DataFrame) -> DataFrame:
    """Compute an ``anomaly_score`` and its main ``reason`` for each order from :func:`build_order_features`."""
    customer_baselines, segment_baselines = materialize_all(
        _compute_baselines(orders, "o_custkey", "own"),
        _compute_baselines(orders, "segment", "segment"),
    )
    joined = lookup_join(
        lookup_join(orders, customer_baselines, "o_custkey"),
        segment_baselines,
        "segment",
        null_safe=True,
    )
    z_scores = joined.withColumns(
        {feature: _robust_z_score(feature) for feature in FEATURES}
    )
    missing_total_penalty = f"nvl2(o_totalprice, 0D, {MISSING_TOTAL_DEVIATION}D)"
    distance = f"sqrt({' + '.join(f'{z_score} * {z_score}' for z_score in [*FEATURES, missing_total_penalty])})"
    reasons = [
        f"struct(abs({feature}) AS size, if({feature} < 0, '{feature} low', '{feature} high') AS reason)"
        for feature in FEATURES
    ]
    reasons.append(
        f"struct({missing_total_penalty} AS size, 'total missing' AS reason)"
    )
    return z_scores.selectExpr(
        "o_orderkey",
        "o_custkey",
        "o_totalprice",
        # Round so that floating-point error in sums does not reorder tied orders between runs.
        f"rint({distance} * 1e6) / 1e6 AS anomaly_score",
        f"greatest({', '.join(reasons)}).reason AS reason",
    ).withColumn("reason", expr("if(anomaly_score > 0, reason, NULL)"))


def order_anomaly_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score every order against its customer's baseline and rank them for review, most anomalous first.

    The score is the order's distance from the baseline in standard deviations, across its total, line count,
    quantity, maximum discount and the difference between header and line totals. ``reason`` names the feature
    with the largest deviation, or a missing total; it is null if nothing deviates.
    """
    scored = score_orders(materialize(build_order_features(RawLayer(spark, raw_dir))))
    review_queue = scored.withColumn("descending", -col("anomaly_score"))
    return sliced_window(
        review_queue, [], ["descending", "o_orderkey"], review_rank=row_number()
    ).drop("descending")

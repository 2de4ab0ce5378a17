"""Inventory analytics: stock cover, reorder points and allocation. Line items and offers are deduplicated."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from cratebook.functions.dates import delivery_days
from cratebook.functions.money import to_cents, from_cents
from cratebook.operators.bloom import bloom_filter_rows
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import running_sum, sliced_window
from cratebook.operators.versions import get_latest_records
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    PARTSUPP_JOIN_KEYS,
    LINEITEM,
    ORDERS,
    PART,
    PARTSUPP,
)
from cratebook.workspace import materialize

OLDEST_ORDER_FIRST = ("is_undated", "o_orderdate", *LINEITEM.key)
# Sizes the Bloom filter of orders with open lines at 33 million bits.
BLOOM_FILTER_PARTITIONS = 256


def _available_stock(raw: RawLayer) -> DataFrame:
    """Sum the ``available`` units per ``p_partkey`` across suppliers. Negative stock is treated as zero."""
    in_stock = raw.current(PARTSUPP, "ps_availqty").filter("ps_availqty > 0")
    return in_stock.groupBy(col("ps_partkey").alias("p_partkey")).agg(
        F.sum("ps_availqty").alias("available")
    )


def _aggregate_recent_daily_totals(
    raw: RawLayer, period_days: int, **amounts: Column
) -> DataFrame:
    """Sum ``amounts`` by product and ship date over the ``period_days`` ending on the dataset's latest ship date.

    Only lines with a positive quantity contribute to the sums.
    """
    metrics = {
        name: when(col("l_quantity") > 0, amount) for name, amount in amounts.items()
    }
    lines = raw.current(
        LINEITEM, "l_shipdate", p_partkey=col("l_partkey"), **metrics
    ).filter("l_shipdate IS NOT NULL")
    daily = materialize(
        lines.groupBy("p_partkey", "l_shipdate").agg(
            *(F.sum(name).alias(name) for name in amounts)
        )
    )
    return daily.filter(
        col("l_shipdate")
        >= daily.agg(date_sub(F.max("l_shipdate"), period_days - 1)).scalar()
    )


def stock_cover(
    spark: SparkSession, raw_dir: str, period_days: int = 90, short_below_days: int = 30
) -> DataFrame:
    """Estimate each product's days of stock cover from its shipping rate over the last ``period_days``.

    ``runs_short`` flags cover below ``short_below_days``. ``cover_days`` is null if nothing shipped in the period.
    """
    raw = RawLayer(spark, raw_dir)
    shipments = _aggregate_recent_daily_totals(
        raw, period_days, hundredths=to_cents("l_quantity")
    )
    stock = _available_stock(raw)
    demand = shipments.groupBy("p_partkey").agg(
        F.sum(col("hundredths").cast("decimal(20,0)")).alias("hundredths")
    )
    products = (
        raw.current(PART)
        .join(stock, "p_partkey", "left")
        .join(demand, "p_partkey", "left")
        .fillna(0)
    )
    scaled_stock = col("available").cast("decimal(20,0)") * (100 * period_days)
    shipped_qty = col("hundredths")
    return products.select(
        "p_partkey",
        "available",
        from_cents(shipped_qty).alias(f"shipped_{period_days}_days"),
        try_divide(scaled_stock.cast("double"), shipped_qty).alias("cover_days"),
        (scaled_stock < shipped_qty * short_below_days).alias("runs_short"),
    )


def reorder_points(
    spark: SparkSession,
    raw_dir: str,
    period_days: int = 365,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute the reorder point for each product shipped in the last ``period_days``.

    ``reorder_point`` is the mean lead-time demand plus a ``safety_stock`` that covers variability in
    daily demand and lead time with probability ``service_level``. Products with no receipts fall back
    to the lead times across all products; if there are no receipts at all, these metrics are null.
    """
    raw = RawLayer(spark, raw_dir)
    days = when(delivery_days() >= 0, delivery_days()).cast("double")
    lead_metrics = {
        "deliveries": when(days.isNotNull(), 1),
        "days": days,
        "squared_days": days * days,
    }
    daily = _aggregate_recent_daily_totals(
        raw, period_days, units=col("l_quantity"), **lead_metrics
    ).dropna(subset=["p_partkey", "units"])
    # Divide by the full period so that days with no shipments count as zero demand.
    daily_units = F.sum("units") / period_days
    deliveries = F.sum("deliveries")
    lead_time_stats = struct(
        (F.sum("days") / deliveries).alias("days"),
        (
            (F.sum("squared_days") * deliveries - F.sum("days") ** 2) / deliveries**2
        ).alias("variance"),
    )
    demand_stats = daily.groupBy("p_partkey").agg(
        daily_units.alias("daily_units"),
        greatest(
            expr("sum(units * units)") / period_days - daily_units**2, lit(0)
        ).alias("daily_variance"),
        when(deliveries > 0, lead_time_stats).alias("lead"),
    )
    lead_demand_stddev = expr(
        "sqrt(lead.days * daily_variance + daily_units * daily_units * abs(lead.variance))"
    )
    return (
        demand_stats.withColumn(
            "lead", coalesce("lead", daily.agg(lead_time_stats).scalar())
        )
        .join(_available_stock(raw), "p_partkey", "left")
        .select(
            "p_partkey",
            expr("coalesce(available, 0) AS available"),
            "daily_units",
            col("lead.days").alias("lead_days"),
            (NormalDist().inv_cdf(service_level) * lead_demand_stddev).alias(
                "safety_stock"
            ),
        )
        .withColumn("reorder_point", expr("daily_units * lead_days + safety_stock"))
        .withColumn("reorder_now", expr("available < reorder_point"))
    )


def get_open_lines(raw: RawLayer, *order_columns: str) -> DataFrame:
    """Return unshipped line items, joined with their order's date and ``order_columns``."""
    is_open = expr("l_shipdate IS NULL AND l_receiptdate IS NULL AND l_quantity > 0")
    lines = (
        raw.read(LINEITEM)
        .dropna(subset=list(LINEITEM.key))
        .withColumn("is_open", is_open)
    )
    # Shuffle only orders that ever had an open line. Keep all versions, since a later one may have closed the line.
    partition_id = pmod(F.hash("l_orderkey"), lit(BLOOM_FILTER_PARTITIONS))
    versions = bloom_filter_rows(
        lines, lines.filter("is_open").select("l_orderkey"), "l_orderkey", partition_id
    )
    latest = get_latest_records(
        versions,
        LINEITEM.key,
        LINEITEM.loaded_at,
        [*PARTSUPP_JOIN_KEYS, "l_quantity", "is_open"],
    )
    open_lines = latest.filter("is_open").drop("is_open")
    orders = raw.current(ORDERS, "o_orderdate", *order_columns)
    return lookup_join(open_lines, orders, {"l_orderkey": "o_orderkey"}).withColumn(
        "is_undated", isnull("o_orderdate")
    )


def open_demand_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Allocate each offer's stock to its unshipped lines, oldest order first (FIFO), and report the shortfall.

    Lines can be partially filled. Lines of undated or unknown orders are allocated last, and lines with no
    matching offer receive no stock.
    """
    raw = RawLayer(spark, raw_dir)
    requested = to_cents("l_quantity")
    demand = sliced_window(
        get_open_lines(raw),
        [*PARTSUPP_JOIN_KEYS],
        OLDEST_ORDER_FIRST,
        asked=running_sum(requested),
    )
    remaining_stock = coalesce(col("ps_availqty").cast("bigint"), lit(0)) * 100 - (
        col("asked") - requested
    )
    allocated = greatest(least(requested, remaining_stock), lit(0))
    return lookup_join(
        demand, raw.current(PARTSUPP, "ps_availqty"), PARTSUPP_JOIN_KEYS
    ).select(
        *LINEITEM.key,
        *PARTSUPP_JOIN_KEYS,
        "l_quantity",
        from_cents(allocated).alias("allocated"),
        from_cents(requested - allocated).alias("shortfall"),
    )

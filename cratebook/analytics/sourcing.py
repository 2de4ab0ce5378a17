"""Supply cost and supplier analytics, computed from deduplicated line items and offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct, when, year

from cratebook.functions.money import (
    to_cents,
    from_cents,
    money_sum,
    money_sum_or_zero,
    net_amount,
    to_decimal_cents,
)
from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import top_n_per_group
from cratebook.operators.versions import as_of_join
from cratebook.sources.dimensions import get_supplier_nations
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import PARTSUPP_JOIN_KEYS, LINEITEM, PART, PARTSUPP
from cratebook.workspace import materialize


def margin_by_supplier_nation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute yearly margin by supplier nation, using the supply cost as of each line's ship date.

    Lines shipped before any priced offer are counted as uncosted and excluded from all amounts.
    """
    raw = RawLayer(spark, raw_dir)
    shipments = (
        raw.current(
            LINEITEM,
            *PARTSUPP_JOIN_KEYS,
            "l_shipdate",
            "l_quantity",
            "l_extendedprice",
            "l_discount"
        )
        .dropna(subset=["l_shipdate", "l_quantity", "l_extendedprice"])
        .withColumnsRenamed(PARTSUPP_JOIN_KEYS)
        .groupBy(*PARTSUPP.key, "l_shipdate")
        .agg(
            count("*").alias("lines"),
            money_sum("l_quantity").alias("quantity"),
            money_sum(net_amount(), places=4).alias("net"),
        )
    )
    shipments_with_cost = as_of_join(
        shipments,
        raw.read(PARTSUPP),
        PARTSUPP.key,
        day="l_shipdate",
        loaded_at=PARTSUPP.loaded_at,
        value="ps_supplycost",
    )
    cost = col("quantity") * col("ps_supplycost")
    return (
        lookup_join(
            shipments_with_cost, get_supplier_nations(raw), {"ps_suppkey": "s_suppkey"}
        )
        .groupBy("n_name", year("l_shipdate").alias("ship_year"))
        .agg(
            expr("sum(if(ps_supplycost IS NULL, 0, lines)) AS costed_lines"),
            expr("sum(if(ps_supplycost IS NULL, lines, 0)) AS uncosted_lines"),
            money_sum_or_zero(when(cost.isNotNull(), col("net")), places=4).alias(
                "net_revenue"
            ),
            money_sum_or_zero(cost, places=4).alias("supply_cost"),
            money_sum_or_zero(col("net") - cost, places=4).alias("margin"),
        )
    )


def cheapest_offer_per_part(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find each product's cheapest known supplier with stock, along with the second-lowest cost and the margin.

    All products are returned, so ``usable_offers`` identifies those with one supplier or none. Ties are
    broken by the lowest supplier key.
    """
    raw = RawLayer(spark, raw_dir)
    offers = (
        raw.current(PARTSUPP, "ps_availqty", "ps_supplycost")
        .filter("ps_availqty > 0")
        .dropna()
    )
    usable_offers = materialize(
        lookup_join(
            offers, get_supplier_nations(raw), {"ps_suppkey": "s_suppkey"}, "inner"
        ).selectExpr("ps_partkey AS p_partkey", "ps_suppkey", "n_name", "ps_supplycost")
    )
    cheapest_offers = (
        top_n_per_group(
            usable_offers, ["p_partkey"], ["ps_supplycost", "ps_suppkey"], limit=2
        )
        .groupBy("p_partkey")
        .agg(
            min_by("ps_suppkey", "position").alias("best_suppkey"),
            min_by("n_name", "position").alias("best_nation"),
            F.min("ps_supplycost").alias("best_cost"),
            expr("max(ps_supplycost) FILTER (WHERE position = 2) AS second_cost"),
        )
    )
    return (
        raw.current(PART, "p_retailprice")
        .join(
            usable_offers.groupBy("p_partkey").agg(count("*").alias("usable_offers")),
            "p_partkey",
            "left",
        )
        .join(cheapest_offers, "p_partkey", "left")
        .fillna(0, ["usable_offers"])
        .withColumn(
            "retail_margin",
            from_cents(to_cents("p_retailprice") - to_cents("best_cost")),
        )
        .drop("p_retailprice")
    )


def supplier_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute supplier concentration per product type: top supplier share and Herfindahl-Hirschman index.

    Shares are based on ordered value before discount. A ``concentration`` of 1 means a single supplier.
    """
    raw = RawLayer(spark, raw_dir)
    lines = raw.current(LINEITEM, *PARTSUPP_JOIN_KEYS, "l_extendedprice").filter(
        "l_suppkey IS NOT NULL AND l_extendedprice > 0"
    )
    supplier_value = from_cents("cents")
    total_value = from_cents(F.sum("cents"))
    return (
        lookup_join(lines, raw.current(PART, "p_type"), {"l_partkey": "p_partkey"})
        .groupBy("p_type", "l_suppkey")
        .agg(F.sum(to_decimal_cents("l_extendedprice")).alias("cents"))
        .groupBy("p_type")
        .agg(
            total_value.alias("gross_value"),
            count("*").alias("suppliers"),
            min_by("l_suppkey", struct(-col("cents"), "l_suppkey")).alias(
                "top_suppkey"
            ),
            (F.max(supplier_value) / total_value).alias("top_share"),
            (
                F.sum(supplier_value * supplier_value) / (total_value * total_value)
            ).alias("concentration"),
        )
    )

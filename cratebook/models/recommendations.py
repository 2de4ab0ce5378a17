"""Recommend products that a customer is likely to order for the first time.

Customers tend to reorder from the same suppliers. Each product appears in two popularity rankings: that of
its top supplier and the market-wide one. Its score (``appeal``) in a ranking is the ranking's share of the
customer's products times the product's share of the ranking's buyers. The higher score is used.

Product order within a ranking is the same for all customers, so only a customer's first few unpurchased
products are candidates. This gives the exact top N without a customer-product cross join or a self-join of
each customer's purchases. Rankings are split into pages, with a customer's purchases on each page encoded
as one bitmask, so candidates are exploded into rows only after the last join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sort_array,
)

from cratebook.operators.joins import lookup_join
from cratebook.operators.ordered import (
    group_sum,
    row_number,
    sliced_window,
    top_n_per_group,
)
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS
from cratebook.workspace import materialize

RANKING_KEY = ["is_market", "l_suppkey"]
# Weight of a purchased product in the market-wide ranking, relative to its supplier's ranking.
MARKET_WEIGHT = 3
# Products per page: one for each bit of a bigint.
PAGE_SIZE = 64
# Pages that may join to more customers than this are replicated (salted) to spread candidate generation across tasks.
READERS_PER_COPY = 10_000


def rank_products(purchases: DataFrame) -> DataFrame:
    """Rank each product by distinct buyers, both market-wide and within its top supplier.

    ``place`` is the rank, ``share`` the product's share of buyers, and ``length`` the size of the ranking.
    ``crowd`` is the sum of the ranking's buyer counts, integer-divided by ``READERS_PER_COPY``.
    """
    buyer_counts = purchases.groupBy("l_partkey").agg(
        count_distinct("o_custkey").alias("buyers")
    )
    top_suppliers = (
        purchases.groupBy("l_partkey", "l_suppkey")
        .count()
        .groupBy("l_partkey")
        .agg(
            expr(
                "min_by(l_suppkey, struct(l_suppkey IS NULL, -count, l_suppkey)) AS seller"
            )
        )
    )
    entries = buyer_counts.join(top_suppliers, "l_partkey").selectExpr(
        "l_partkey",
        "buyers",
        "-buyers AS descending",
        "stack(2, true, 0L, false, seller) AS (is_market, l_suppkey)",
    )
    measures = {
        "place": row_number(),
        "length": group_sum(lit(1)),
        "total": group_sum(col("buyers")),
    }
    ranked = sliced_window(
        entries.dropna(), RANKING_KEY, ["descending", "l_partkey"], **measures
    )
    skew_factor = f"total div {READERS_PER_COPY} AS crowd"
    return ranked.selectExpr(
        *RANKING_KEY,
        "length",
        skew_factor,
        "place",
        "l_partkey",
        "buyers / total AS share",
    )


def recommend(purchases: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` highest-scoring unpurchased products for each ``o_custkey`` in ``purchases``."""
    rankings = materialize(rank_products(purchases))
    affinity_key = ["o_custkey", *RANKING_KEY]
    purchased = lookup_join(
        purchases.select("o_custkey", "l_partkey").distinct(),
        rankings,
        "l_partkey",
        "inner",
    )
    purchased = materialize(purchased.select(*affinity_key, "length", "crowd", "place"))
    affinities = purchased.groupBy(*affinity_key).agg(
        count("*").alias("products"),
        F.max("length").alias("length"),
        F.max("crowd").alias("crowd"),
    )

    page_expr = f"(place - 1) div {PAGE_SIZE} AS page"
    bit_expr = f"shiftleft(1L, int((place - 1) % {PAGE_SIZE})) AS bit"
    # Later pages need fewer replicas: only the few customers with many purchases in the ranking reach them.
    num_replicas = f"crowd div greatest(page * {PAGE_SIZE} - {top:d}, 1) + 1"
    pages = (
        rankings.selectExpr(
            *RANKING_KEY,
            "crowd",
            page_expr,
            f"struct(place, {bit_expr}, l_partkey, share) AS entry",
        )
        .groupBy(*RANKING_KEY, "crowd", "page")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .selectExpr(
            *RANKING_KEY,
            "page",
            "entries",
            f"explode(sequence(0L, {num_replicas} - 1)) AS copy",
        )
    )

    # The first ``top`` unpurchased products of a ranking are within its first ``products + top`` positions.
    top_purchased = lookup_join(
        purchased.select(*affinity_key, "place"), affinities, affinity_key
    ).filter(col("place") <= col("products") + top)
    last_page = f"(least(length, products + {top:d}) - 1) div {PAGE_SIZE}"
    affinity_cols = [*affinity_key, "products", "crowd"]
    empty_masks = affinities.selectExpr(
        *affinity_cols, f"explode(sequence(0L, {last_page})) AS page", "0L AS bit"
    )
    purchase_masks = (
        top_purchased.selectExpr(*affinity_cols, page_expr, bit_expr)
        .unionByName(empty_masks)
        .groupBy(*affinity_cols, "page")
        .agg(bit_or("bit").alias("taken"))
        .withColumn("copy", expr(f"pmod(xxhash64(o_custkey), {num_replicas})"))
    )
    unpurchased = f"slice(filter(entries, entry -> entry.place <= products + {top:d} AND entry.bit & taken = 0), 1, {top:d})"
    candidates = (
        lookup_join(purchase_masks, pages, [*RANKING_KEY, "page", "copy"], "inner")
        .selectExpr(*affinity_key, "products", f"inline({unpurchased})")
        .selectExpr(
            "o_custkey",
            "l_partkey",
            f"share * products * if(is_market, {MARKET_WEIGHT}, 1) AS appeal",
        )
    )

    # A product appears in at most two rankings, so ``2 * top`` candidates contain the ``top`` distinct products.
    order_by = [desc("appeal"), "l_partkey"]
    top_candidates = top_n_per_group(candidates, ["o_custkey"], order_by, 2 * top)
    deduplicated = top_candidates.groupBy("o_custkey", "l_partkey").agg(
        F.max("appeal").alias("appeal")
    )
    recommendations = top_n_per_group(deduplicated, ["o_custkey"], order_by, top)
    return recommendations.select("o_custkey", "position", "l_partkey")


def part_recommendations(
    spark: SparkSession, raw_dir: str, cutoff: str = "2024-01-01", top: int = 10
) -> DataFrame:
    """Recommend ``top`` new products to each customer, based on orders placed before ``cutoff``."""
    raw = RawLayer(spark, raw_dir)
    lines = raw.current(LINEITEM, "l_partkey", "l_suppkey").filter(
        "l_partkey IS NOT NULL"
    )
    orders = (
        raw.current(ORDERS, "o_custkey", "o_orderdate")
        .dropna()
        .filter(col("o_orderdate") < cutoff)
    )
    purchases = lookup_join(lines, orders, {"l_orderkey": "o_orderkey"}, "inner")
    return recommend(
        materialize(purchases.select("o_custkey", "l_partkey", "l_suppkey")), top
    )

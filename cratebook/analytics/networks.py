"""Graph analytics for the supplier and trade networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from cratebook.operators.components import assign_connected_components
from cratebook.operators.cover import find_minimal_set_cover
from cratebook.operators.joins import lookup_join
from cratebook.operators.unions import union_all
from cratebook.operators.walks import breadth_first_search, page_rank
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS, PARTSUPP
from cratebook.workspace import materialize


def _read_part_supplier_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the current part-supplier pairs, regardless of stock or cost."""
    return materialize(RawLayer(spark, raw_dir).current(PARTSUPP))


def supply_network_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Find the connected components (networks) of suppliers linked by shared products.

    Demand can only shift between suppliers in the same network. ``network_id`` is the network's smallest
    supplier key.
    """
    offers = _read_part_supplier_pairs(spark, raw_dir)
    members = assign_connected_components(
        offers, "ps_suppkey", "ps_partkey"
    ).withColumnRenamed("group_id", "network_id")
    # All suppliers of a product are in the same network, so count each product under just one of them.
    products = (
        offers.groupBy("ps_partkey")
        .agg(F.min("ps_suppkey").alias("ps_suppkey"))
        .groupBy("ps_suppkey")
        .count()
    )
    network_stats = (
        members.join(products, "ps_suppkey", "left")
        .groupBy("network_id")
        .agg(
            count("*").alias("network_suppliers"),
            F.sum("count").alias("network_products"),
        )
    )
    return lookup_join(members, network_stats, "network_id")


def supplier_outage_reach(
    spark: SparkSession, raw_dir: str, supplier: int | None = None
) -> DataFrame:
    """Trace how an outage at ``supplier`` (by default the largest) would shift demand through shared products.

    ``exposed_products`` counts the products a supplier shares with suppliers one hop closer to the outage.
    """
    offers = _read_part_supplier_pairs(spark, raw_dir)
    suppliers = offers.groupBy("ps_suppkey").count()
    if supplier is None:
        source = suppliers.orderBy(desc("count"), "ps_suppkey").limit(1)
    else:
        source = suppliers.filter(col("ps_suppkey") == supplier)
    reachable = breadth_first_search(source, offers, "ps_suppkey", "ps_partkey")
    return suppliers.join(reachable, "ps_suppkey", "left").selectExpr(
        "ps_suppkey", "hops", "coalesce(links_back, 0) AS exposed_products"
    )


def trade_network_rank(
    spark: SparkSession, raw_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the customer-supplier graph, with edges weighted by line count.

    A party ranks highly if it trades heavily with other highly ranked parties. Scores sum to 1.
    """
    raw = RawLayer(spark, raw_dir)
    lines = raw.current(LINEITEM, "l_suppkey").dropna()
    orders = raw.current(ORDERS, "o_custkey").dropna()
    edges = (
        lookup_join(lines, orders, {"l_orderkey": "o_orderkey"}, "inner")
        .groupBy("o_custkey", "l_suppkey")
        .count()
    )
    party_types = ("customer", "supplier")
    return union_all(
        ranks.selectExpr(
            f"'{party}' AS party_type",
            f"{party} AS party_key",
            "strength AS line_count",
            "score",
        )
        for party, ranks in page_rank(
            edges.toDF(*party_types, "weight"), party_types, iterations, damping
        ).items()
    )


def supplier_consolidation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Select a minimal set of suppliers that covers every product, and assign each product to one of them.

    Each selected supplier offers at least one product that no other selected one does. Stock and cost are ignored.
    """
    return find_minimal_set_cover(
        _read_part_supplier_pairs(spark, raw_dir), "ps_suppkey", "ps_partkey"
    ).selectExpr("ps_partkey", "choices AS offer_count", "ps_suppkey AS kept_suppkey")

"""Assign the backlog of unshipped line items to suppliers.

An offer's effective cost is its unit cost plus a penalty for each day of its supplier's average delay.
A shipment is everything one supplier sends for one order, and has a fixed cost. The plan is built in three
steps, using running totals rather than a search over all line items and offers of a product:

1. Allocation. A product's total stock goes to its line items, oldest order first. Unmet demand is marked short.
2. Assignment. Line items consume the cheapest stock first, and are split when an offer is exhausted.
3. Consolidation. A shipment's items move to another supplier when the extra cost is less than the shipment
   costs saved. Every move lowers the total cost, and iteration stops when no move is found. After the
   first iteration, only orders whose options may have changed are re-evaluated.

No offer is allocated more than its stock, and no line item is short while its product has stock left.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
)

from cratebook.analytics.inventory import OLDEST_ORDER_FIRST, get_open_lines
from cratebook.functions.money import to_cents, from_cents
from cratebook.operators.joins import lookup_join, with_group_totals
from cratebook.operators.ordered import (
    next_non_null,
    previous_non_null,
    running_sum,
    sliced_window,
)
from cratebook.operators.unions import union_all
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, PARTSUPP, SUPPLIER
from cratebook.workspace import materialize, materialize_all

OFFER_KEY = ["l_partkey", "planned_suppkey"]
SHIPMENT_KEY = ["l_orderkey", "planned_suppkey"]
# Smoothing weight: the global mean delay counts as this many of a supplier's own deliveries.
PRIOR_DELIVERIES = 10


def get_in_stock_offers(raw: RawLayer, daily_delay_rate: float) -> DataFrame:
    """Return known suppliers' priced offers with ``stock`` (in hundredths), expected delay and ``effective_cost``."""
    delay = greatest("days_after_promise", lit(0))
    delivery_stats = materialize(
        raw.current(
            LINEITEM,
            "l_suppkey",
            days_after_promise=datediff("l_receiptdate", "l_commitdate"),
        )
        .dropna()
        .groupBy(col("l_suppkey").alias("s_suppkey"))
        .agg(F.sum(delay).alias("days_late"), count("*").alias("deliveries"))
    )
    mean_delay = delivery_stats.selectExpr(
        "coalesce(sum(days_late) / sum(deliveries), 0)"
    ).scalar()
    expected_delay = (col("days_late") + mean_delay * PRIOR_DELIVERIES) / (
        col("deliveries") + PRIOR_DELIVERIES
    )
    suppliers = (
        raw.current(SUPPLIER)
        .join(delivery_stats, "s_suppkey", "left")
        .fillna(0, ["days_late", "deliveries"])
        .withColumn("expected_delay_days", expected_delay)
    )
    offers = (
        raw.current(PARTSUPP, "ps_availqty", "ps_supplycost")
        .filter("ps_availqty > 0")
        .dropna()
    )
    return lookup_join(offers, suppliers, {"ps_suppkey": "s_suppkey"}, "inner").select(
        col("ps_partkey").alias("l_partkey"),
        col("ps_suppkey").alias("planned_suppkey"),
        (col("ps_availqty").cast("bigint") * 100).alias("stock"),
        col("ps_supplycost").alias("unit_cost"),
        "expected_delay_days",
        (
            col("ps_supplycost") * (1 + col("expected_delay_days") * daily_delay_rate)
        ).alias("effective_cost"),
    )


def allocate_stock(backlog: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``served``, the quantity in hundredths allocated to each line item, oldest order first."""
    supply = offers.groupBy("l_partkey").agg(F.sum("stock").alias("supply"))
    requested_qty = to_cents("l_quantity")
    cumulative_demand = sliced_window(
        backlog, ["l_partkey"], OLDEST_ORDER_FIRST, asked=running_sum(requested_qty)
    )
    remaining_stock = coalesce("supply", lit(0)) - (col("asked") - requested_qty)
    allocated_qty = greatest(least(requested_qty, remaining_stock), lit(0))
    return (
        lookup_join(cumulative_demand, supply, "l_partkey")
        .withColumn("served", allocated_qty)
        .drop("asked", "supply")
    )


def assign_cheapest_offers(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """Assign ``lines`` to the cheapest ``offers`` for their product, which must have enough stock.

    Running totals turn each product's demand and stock into intervals on a shared axis. Each interval
    between consecutive boundaries falls within exactly one line item and one offer.
    """
    demand = lines.select(
        "l_partkey",
        *OLDEST_ORDER_FIRST,
        col("served").alias("size"),
        struct(*LINEITEM.key).alias("line"),
    )
    stock = offers.selectExpr(*OFFER_KEY, "effective_cost", "stock AS size")
    demand_and_stock = union_all([demand, stock]).withColumn("is_stock", isnull("line"))
    order_by = ["effective_cost", "planned_suppkey", *OLDEST_ORDER_FIRST]
    boundaries = sliced_window(
        demand_and_stock,
        ["l_partkey", "is_stock"],
        order_by,
        upper=running_sum(col("size")),
    )
    intervals = sliced_window(
        boundaries.select(*OFFER_KEY, "line", "upper", "is_stock"),
        ["l_partkey"],
        ["upper", "is_stock"],
        lower=previous_non_null(col("upper")),
        next_line=next_non_null(col("line")),
        next_supplier=next_non_null(col("planned_suppkey")),
    )
    return (
        intervals.selectExpr(
            "coalesce(line, next_line) AS line",
            "l_partkey",
            "coalesce(planned_suppkey, next_supplier) AS planned_suppkey",
            "upper - coalesce(lower, 0) AS amount",
        )
        .filter("amount > 0 AND line IS NOT NULL")
        .select("line.*", *OFFER_KEY, "amount")
    )


def consolidate_shipments(
    allocations: DataFrame, offers: DataFrame, shipment_cost: float
) -> DataFrame:
    """Move materialized ``allocations`` between suppliers while total cost falls, marking moved rows ``bundled``."""
    active = allocations
    competing = allocations
    active_offers = offers
    while True:
        items, spare_offers = materialize_all(
            _aggregate_shipment_items(active, active_offers),
            _get_offers_with_spare_stock(competing, active_offers),
        )
        proposed_moves, moves = _select_moves(items, spare_offers, shipment_cost)
        if moves.isEmpty():
            return allocations
        affected = _find_affected_orders(
            allocations,
            materialize(_compute_min_spare_stock(items, spare_offers, moves)),
        )
        allocations, orders = materialize_all(
            _apply_moves(allocations, moves),
            proposed_moves.select("l_orderkey").union(affected).distinct(),
        )
        active = materialize(
            lookup_join(allocations, orders, "l_orderkey", "left_semi")
        )
        products = active.select("l_partkey").distinct()
        competing, active_offers = (
            lookup_join(df, products, "l_partkey", "left_semi")
            for df in (allocations, offers)
        )


def _apply_moves(allocations: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply ``moves`` to ``allocations``, merging rows that end up with the same line item and supplier."""
    orders = moves.select("l_orderkey").distinct()
    affected, unaffected = (
        lookup_join(allocations, orders, "l_orderkey", how)
        for how in ("left_semi", "left_anti")
    )
    moved = lookup_join(affected, moves, SHIPMENT_KEY).withColumn(
        "planned_suppkey", coalesce("target", "planned_suppkey")
    )
    decision = expr(
        "if(some(target IS NOT NULL OR decision = 'bundled'), 'bundled', 'cheapest') AS decision"
    )
    merged = moved.groupBy(*LINEITEM.key, *OFFER_KEY).agg(
        F.sum("amount").alias("amount"), decision
    )
    return merged.union(unaffected.select(*merged.columns))


def _compute_min_spare_stock(
    items: DataFrame, spare_offers: DataFrame, moves: DataFrame
) -> DataFrame:
    """Compute ``steady`` per product: the minimum spare stock of any changed offer, before or after ``moves``."""
    stock_deltas = (
        lookup_join(items, moves, SHIPMENT_KEY, "inner")
        .selectExpr(
            "l_partkey",
            "stack(2, planned_suppkey, amount, target, -amount) AS (target, freed)",
        )
        .groupBy("l_partkey", "target")
        .agg(F.sum("freed").alias("freed"))
        .filter("freed != 0")
    )
    min_spare_stock = expr("min(coalesce(spare, 0) + least(freed, 0)) AS steady")
    return (
        stock_deltas.join(spare_offers, ["l_partkey", "target"], "left")
        .groupBy("l_partkey")
        .agg(min_spare_stock)
    )


def _find_affected_orders(
    allocations: DataFrame, min_spare_stock: DataFrame
) -> DataFrame:
    """Return orders allocated more of a product than ``steady``. Other orders' feasible targets are unchanged."""
    changed_product_rows = lookup_join(
        allocations, min_spare_stock, "l_partkey", "inner"
    )
    totals = changed_product_rows.groupBy("l_orderkey", "l_partkey", "steady").agg(
        F.sum("amount").alias("amount")
    )
    return totals.filter("amount > steady").select("l_orderkey")


def _aggregate_shipment_items(allocations: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the ``amount`` and cost per shipment and product, with the shipment's product count as ``products``."""
    priced = lookup_join(
        allocations, offers.select(*OFFER_KEY, "effective_cost"), OFFER_KEY
    )
    items = priced.groupBy(*SHIPMENT_KEY, "l_partkey", "effective_cost").agg(
        F.sum("amount").alias("amount")
    )
    return with_group_totals(items, SHIPMENT_KEY, products=count("*"))


def _get_offers_with_spare_stock(
    allocations: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return offers with unallocated (``spare``) stock, with the supplier key renamed to ``target``."""
    used_stock = allocations.groupBy(*OFFER_KEY).agg(F.sum("amount").alias("used"))
    remaining_stock = offers.join(used_stock, OFFER_KEY, "left").selectExpr(
        "l_partkey",
        "planned_suppkey AS target",
        "effective_cost AS target_cost",
        "stock - coalesce(used, 0) AS spare",
    )
    return remaining_stock.filter("spare > 0")


def _find_candidate_targets(
    items: DataFrame, spare_offers: DataFrame, shipment_cost: float
) -> DataFrame:
    """Return every ``target`` supplier to which moving a shipment could reduce cost.

    A target must offer every product in a shipment, so only offers for the rarest product are searched. A supplier
    new to the order reduces cost only if it is cheaper or also takes a second shipment. The order's shipment with
    the most options therefore searches only cheaper suppliers, and also tries the order's current suppliers and
    the candidates found for its other shipments.
    """
    offer_stats = spare_offers.groupBy("l_partkey").agg(
        count("*").alias("choices"), F.min("target_cost").alias("least_cost")
    )
    movable = (
        lookup_join(items, offer_stats, "l_partkey", "inner")
        .groupBy(*SHIPMENT_KEY, "products")
        .agg(
            count("*").alias("offered"),
            expr("sum((least_cost - effective_cost) * amount / 100) AS least_extra"),
            expr("min(struct(choices, l_partkey, amount, least_cost)) AS rarest"),
        )
        .filter("offered = products")
        .select(*SHIPMENT_KEY, "least_extra", "rarest.*")
    )
    most_options_supplier = expr(
        "max(struct(choices, planned_suppkey)).planned_suppkey"
    )
    movable = materialize(
        with_group_totals(movable, ["l_orderkey"], widest=most_options_supplier)
    )

    has_most_options = col("planned_suppkey") == col("widest")
    # Maximum a target may cost above the cheapest spare offers. The extra cent allows for rounding error.
    max_premium = when(has_most_options, 0).otherwise(shipment_cost + 0.01) - col(
        "least_extra"
    )
    candidates = (
        lookup_join(
            movable.withColumn("room", max_premium).filter("room > 0"),
            spare_offers,
            "l_partkey",
            "inner",
        )
        .filter("amount <= spare AND (target_cost - least_cost) * amount / 100 < room")
        .select(*SHIPMENT_KEY, "target")
    )
    order_targets = candidates.select("l_orderkey", "target").union(
        items.select(*SHIPMENT_KEY)
    )
    shared_candidates = lookup_join(
        order_targets,
        movable.filter(has_most_options).select(*SHIPMENT_KEY),
        "l_orderkey",
        "inner",
    )
    return (
        candidates.unionByName(shared_candidates)
        .filter("target != planned_suppkey")
        .distinct()
    )


def _price_move_options(
    items: DataFrame, spare_offers: DataFrame, shipment_cost: float
) -> DataFrame:
    """Join shipment ``items`` to candidate targets with enough stock and add the ``extra`` cost of moving them."""
    candidates = lookup_join(
        _find_candidate_targets(items, spare_offers, shipment_cost),
        items,
        SHIPMENT_KEY,
        "inner",
    )
    in_stock = lookup_join(
        candidates, spare_offers, ["l_partkey", "target"], "inner"
    ).filter("amount <= spare")
    return in_stock.withColumn(
        "extra", expr("(target_cost - effective_cost) * amount / 100")
    )


def _select_moves(
    items: DataFrame, spare_offers: DataFrame, shipment_cost: float
) -> tuple[DataFrame, DataFrame]:
    """Return the proposed and accepted shipment moves. Accepted moves can be applied together and reduce cost."""
    options = materialize(_price_move_options(items, spare_offers, shipment_cost))
    shipments = items.select(*SHIPMENT_KEY).distinct()

    # An order's shipments share a target's stock; otherwise an infeasible bundle could outrank feasible ones.
    affordable = lookup_join(
        options,
        _filter_full_shipment_targets(options, shipment_cost),
        [*SHIPMENT_KEY, "target"],
        "left_semi",
    )
    demand_window = Window.partitionBy("l_orderkey", "l_partkey", "target").orderBy(
        "planned_suppkey"
    )
    feasible = affordable.withColumn(
        "asked", F.sum("amount").over(demand_window)
    ).filter("asked <= spare")

    # Each shipment picks its highest-gain bundle. If it is that bundle's target, it stays to receive the others.
    profitable = _filter_profitable_moves(
        materialize(_filter_full_shipment_targets(feasible, shipment_cost)),
        shipments,
        shipment_cost,
    )
    target_shipments = profitable.withColumn("planned_suppkey", col("target"))
    best_targets = (
        profitable.union(target_shipments)
        .groupBy(*SHIPMENT_KEY)
        .agg(expr("max(struct(gain, target)).target AS target"))
    )
    proposed_moves = materialize(best_targets.filter("target != planned_suppkey"))
    if proposed_moves.isEmpty():
        return proposed_moves, proposed_moves

    stock_requests = lookup_join(
        options, proposed_moves, [*SHIPMENT_KEY, "target"], "left_semi"
    )
    cumulative_demand = sliced_window(
        stock_requests,
        ["l_partkey", "target"],
        SHIPMENT_KEY,
        asked=running_sum(col("amount")),
    )
    in_stock_moves = _filter_full_shipment_targets(
        cumulative_demand.filter("asked <= spare"), shipment_cost
    )
    unmoved = shipments.join(proposed_moves, SHIPMENT_KEY, "left_anti")
    return proposed_moves, materialize(
        _filter_profitable_moves(in_stock_moves, unmoved, shipment_cost).drop("gain")
    )


def _filter_full_shipment_targets(
    options: DataFrame, shipment_cost: float
) -> DataFrame:
    """Keep targets that can supply a whole shipment at an extra cost below ``shipment_cost``, adding the ``saving``."""
    saving = (shipment_cost - F.sum("extra")).alias("saving")
    target_totals = options.groupBy(*SHIPMENT_KEY, "target", "products").agg(
        count("*").alias("offered"), saving
    )
    return target_totals.filter("offered = products AND saving > 0").select(
        *SHIPMENT_KEY, "target", "saving"
    )


def _filter_profitable_moves(
    moves: DataFrame, shipments: DataFrame, shipment_cost: float
) -> DataFrame:
    """Keep ``moves`` with a positive ``gain`` per order and target. Targets not in ``shipments`` add a shipment cost."""
    existing_targets = shipments.selectExpr(
        "l_orderkey", "planned_suppkey AS target", "true AS is_sending"
    )
    bundles = moves.groupBy("l_orderkey", "target").agg(F.sum("saving").alias("saved"))
    gain = F.round(
        col("saved") - when(col("is_sending"), 0).otherwise(shipment_cost), 2
    )
    profitable = (
        bundles.join(existing_targets, ["l_orderkey", "target"], "left")
        .withColumn("gain", gain)
        .filter("gain > 0")
    )
    return lookup_join(moves, profitable, ["l_orderkey", "target"], "inner").select(
        *SHIPMENT_KEY, "target", "gain"
    )


def plan_backlog(
    backlog: DataFrame, offers: DataFrame, shipment_cost: float
) -> DataFrame:
    """Return each line item's ``amount`` (in hundredths) per supplier and any shortfall, labelled by ``decision``."""
    allocated = materialize(allocate_stock(backlog, offers))
    served_lines = allocated.filter("served > 0")
    offers = materialize(
        lookup_join(
            offers,
            served_lines.select("l_partkey").distinct(),
            "l_partkey",
            "left_semi",
        )
    )
    initial_plan = materialize(
        assign_cheapest_offers(served_lines, offers).withColumn(
            "decision", lit("cheapest")
        )
    )
    unmet_demand = allocated.select(
        *LINEITEM.key,
        "l_partkey",
        (to_cents("l_quantity") - col("served")).alias("amount"),
    )
    shortfalls = unmet_demand.filter("amount > 0").withColumn("decision", lit("short"))
    return union_all(
        [consolidate_shipments(initial_plan, offers, shipment_cost), shortfalls]
    )


def backlog_sourcing_plan(
    spark: SparkSession,
    raw_dir: str,
    shipment_cost: float = 50.0,
    daily_delay_rate: float = 0.01,
) -> DataFrame:
    """Reassign all unshipped line items to suppliers based on cost, stock, expected delay and shipments per order.

    Returns one row per line item and planned supplier, plus a row with a null supplier for any shortfall. All
    offers are eligible for assignment, and all offers with spare stock are eligible for consolidation.
    """
    raw = RawLayer(spark, raw_dir)
    backlog, offers = materialize_all(
        get_open_lines(raw), get_in_stock_offers(raw, daily_delay_rate)
    )
    original_suppliers = backlog.select(*LINEITEM.key, "l_suppkey")
    plan = lookup_join(
        plan_backlog(backlog, offers, shipment_cost), original_suppliers, LINEITEM.key
    )
    return lookup_join(plan, offers, OFFER_KEY).select(
        *LINEITEM.key,
        "l_partkey",
        "l_suppkey",
        "planned_suppkey",
        from_cents("amount").alias("quantity"),
        "unit_cost",
        "expected_delay_days",
        "decision",
    )

"""The parts report: offered products by supplier nation, product type and container.

Each offer row counts once per combination of matching product and supplier rows. The full join could be
far larger than the input, so duplicate rows are pre-aggregated into weights to avoid the fan-out.

The three string grouping columns are dictionary-encoded as two numeric codes, ``nation`` and ``kind``,
for the shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from cratebook.operators.codebook import build_codebook
from cratebook.operators.joins import lookup_join
from cratebook.operators.quantiles import with_cumulative_counts
from cratebook.operators.unions import union_all
from cratebook.sources.dimensions import with_nation

PART_KIND_COLUMNS = ("p_type", "p_container")
GROUP_LABEL_COLUMNS = ("n_name", *PART_KIND_COLUMNS)
GROUP_COLUMNS = ("nation", "kind")
PRICE, COST = 0, 1
AMOUNTS = {"retailprice": PRICE, "supplycost": COST}


def summarise_parts(
    offers: DataFrame, parts: DataFrame, suppliers: DataFrame, nations: DataFrame
) -> DataFrame:
    """Compute the distinct product count, total size, and retail price and supply cost statistics per group.

    Offers with an unmatched product, supplier or nation are kept with null group labels. The ``mean_``
    columns are exact medians, computed from a histogram with at most one row per cent of the price range,
    regardless of group size.
    """
    # Parts with a null key match no offer, so null their kind columns. This also keeps a constant kind usable as a join key.
    parts = parts.withColumns(
        {name: when(isnotnull("p_partkey"), col(name)) for name in PART_KIND_COLUMNS}
    )
    nation_codes_df = build_codebook(nations, ["n_name"], "nation")
    kind_codes_df = build_codebook(parts, PART_KIND_COLUMNS, "kind")
    amounts_df = _weighted_amounts(
        offers,
        lookup_join(parts, kind_codes_df, PART_KIND_COLUMNS, null_safe=True),
        lookup_join(
            with_nation(suppliers, "s_nationkey", nations), nation_codes_df, "n_name"
        ),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("weight", "size", "products"))
    histogram_df = amounts_df.groupBy(*GROUP_COLUMNS, "amount", "value").agg(*sum_exprs)
    cumulative_df = with_cumulative_counts(
        histogram_df.withColumn("weight", expr("nvl2(value, weight, NULL)")),
        [*GROUP_COLUMNS, "amount"],
        "value",
    )
    metric_exprs = ["coalesce(sum(products), 0) AS parts_count", "sum(size) AS size"]
    for amount_name, amount_code in AMOUNTS.items():
        filter_clause = f"FILTER (WHERE amount = {amount_code})"
        metric_exprs += [
            f"sum(value * weight) {filter_clause} / sum(weight) {filter_clause} AS avg_{amount_name}",
            f"min(if(counted * 2 >= value_count, value, NULL)) {filter_clause} AS mean_{amount_name}",
            f"min(value) {filter_clause} AS min_{amount_name}",
            f"max(value) {filter_clause} AS max_{amount_name}",
        ]
    metrics_df = cumulative_df.groupBy(*GROUP_COLUMNS).agg(*map(expr, metric_exprs))
    decoded_df = lookup_join(
        lookup_join(metrics_df, kind_codes_df, "kind"), nation_codes_df, "nation"
    )
    return decoded_df.select(
        *(col(name).alias(name.upper()) for name in GROUP_LABEL_COLUMNS),
        *metrics_df.drop(*GROUP_COLUMNS).columns,
    )


def _weighted_amounts(
    offers: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each group's retail prices and supply costs, weighted by their row counts in the full join.

    Costs and prices are weighted separately to avoid a Cartesian product of each part's costs and prices.
    """
    weighted_offers_df = (
        lookup_join(
            offers,
            suppliers.groupBy("s_suppkey", "nation").count(),
            {"ps_suppkey": "s_suppkey"},
        )
        .groupBy("ps_partkey", "nation", "ps_supplycost")
        .agg(expr("sum(coalesce(count, 1)) AS offer_rows"))
    )
    part_counts_df = parts.groupBy("p_partkey", "kind").count()
    costs_df = lookup_join(
        weighted_offers_df, part_counts_df, {"ps_partkey": "p_partkey"}
    ).selectExpr(
        *GROUP_COLUMNS,
        f"{COST} AS amount",
        "ps_supplycost AS value",
        "offer_rows * coalesce(count, 1) AS weight",
    )

    offer_counts_df = weighted_offers_df.groupBy("ps_partkey", "nation").agg(
        expr("sum(offer_rows) AS offer_rows")
    )
    # Add one marker row per product and kind, with a null price, to count distinct products.
    product_markers_df = part_counts_df.selectExpr(
        "p_partkey", "kind", "least(count, 1) AS products"
    )
    parts_with_markers_df = union_all(
        [
            parts.select("p_partkey", "kind", "p_retailprice", "p_size"),
            product_markers_df,
        ]
    )
    prices_df = lookup_join(
        parts_with_markers_df, offer_counts_df, {"p_partkey": "ps_partkey"}, "inner"
    ).selectExpr(
        *GROUP_COLUMNS,
        f"{PRICE} AS amount",
        "p_retailprice AS value",
        "offer_rows AS weight",
        "offer_rows * p_size AS size",
        "products",
    )
    return union_all([prices_df, costs_df])

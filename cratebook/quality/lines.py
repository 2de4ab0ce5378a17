"""Row-level data quality checks for line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, concat_ws, expr, lit, when

from cratebook.functions.money import to_cents, from_cents
from cratebook.operators.joins import lookup_join
from cratebook.operators.quantiles import exact_quantiles, lower_median
from cratebook.parallel import run_parallel
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sinks.versions import KEEP_VERSIONS, get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS
from cratebook.workspace import materialize, resolve_output_dir

# Maps each rule name to a SQL condition that is true when a line item violates the rule.
VALIDATION_RULES = {
    "order": "l_orderkey IS NULL OR is_orphan",
    "quantity": "l_quantity IS NULL OR l_quantity <= 0",
    "price": "l_extendedprice IS NULL OR l_extendedprice <= 0",
    "rate": "l_discount < 0 OR l_discount > 1 OR l_tax < 0 OR l_tax > 1",
    "dates": "l_receiptdate IS NOT NULL AND (l_shipdate IS NULL OR l_shipdate > l_receiptdate)",
    "flag": "l_returnflag IS NULL OR l_returnflag NOT IN ('A', 'R', 'N')",
}


def validate_lines(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reasons``, a comma-separated list of the rules each line item violates."""
    # Find orphans using only the keys. There are usually few, so full line item rows need not be shuffled.
    order_keys_df = lines_df.select("l_orderkey").distinct()
    orphan_keys_df = materialize(
        order_keys_df.join(
            orders_df.select("o_orderkey").distinct(),
            expr("l_orderkey = o_orderkey"),
            "anti",
        )
    )
    flagged_df = lookup_join(
        lines_df, orphan_keys_df.withColumn("is_orphan", lit(True)), "l_orderkey"
    )
    reasons = concat_ws(
        ",",
        *(
            when(expr(violation_sql), name)
            for name, violation_sql in VALIDATION_RULES.items()
        ),
    )
    is_valid = expr(
        " AND ".join(
            f"({violation_sql}) IS NOT TRUE"
            for violation_sql in VALIDATION_RULES.values()
        )
    )
    return flagged_df.select(
        *lines_df.columns, is_valid.alias("is_valid"), reasons.alias("reasons")
    )


def lineitems_quarantine(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Split raw line items into ``lineitems_clean`` and ``lineitems_quarantine`` and list the quarantined rows.

    Every row is written to exactly one table. A row is quarantined for an unmatched order, a non-positive
    quantity or price, a rate outside 0 to 1, a receipt date before the ship date, or an invalid return flag.
    """
    raw, out_dir = RawLayer(spark, raw_dir), resolve_output_dir(spark, out_dir)
    validated_df = validate_lines(raw.read(LINEITEM), raw.read(ORDERS))
    output_dfs = {
        "clean": validated_df.filter("is_valid").drop("reasons"),
        "quarantine": validated_df.filter("NOT is_valid"),
    }

    def publish(name: str) -> DataFrame:
        table = get_versioned_table(spark, out_dir, schema, f"lineitems_{name}")
        return table.publish(output_dfs[name].drop("is_valid"), keep=keep_versions)

    _, quarantined_df = run_parallel(spark, publish, output_dfs)
    return quarantined_df.select(*LINEITEM.key, LINEITEM.loaded_at, "reasons")


def _unit_price_cents() -> Column:
    """Return price divided by quantity in whole cents, rounded half up, or null unless both are positive."""
    price = to_cents("l_extendedprice")
    quantity = to_cents("l_quantity")
    return when(
        (price > 0) & (quantity > 0),
        call_function("div", 200 * price + quantity, 2 * quantity),
    )


def unit_price_outliers(
    spark: SparkSession, raw_dir: str, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find line items whose unit price is more than ``factor`` times higher or lower than the product's median.

    These are usually caused by a misplaced decimal point. Only current line items with a positive price
    and quantity are considered, and only for products with at least ``min_lines`` of them.
    """
    unit_prices_df = materialize(
        RawLayer(spark, raw_dir)
        .current(LINEITEM, "l_partkey", unit=_unit_price_cents())
        .dropna()
    )
    medians_df = exact_quantiles(
        unit_prices_df, ["l_partkey"], "unit", {"median": lower_median}
    )
    unit_price = col("unit")
    median_price = col("median")
    return (
        lookup_join(
            unit_prices_df,
            medians_df.filter(col("value_count") >= min_lines),
            "l_partkey",
            "inner",
        )
        .filter(
            (unit_price > median_price * factor) | (unit_price * factor < median_price)
        )
        .select(
            *LINEITEM.key,
            "l_partkey",
            from_cents(unit_price).alias("unit_price"),
            from_cents(median_price).alias("median_unit_price"),
            col("value_count").alias("product_lines"),
        )
    )

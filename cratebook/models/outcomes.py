"""Models that predict line item outcomes: transit time, late delivery and returns.

Each job trains on line items whose outcome was known before ``cutoff`` and scores those from that date
onward, returning predictions alongside actual outcomes. To avoid leakage, models use only features known at
prediction time. When ``retrain`` is false, the job uses the model last saved in the output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, log1p, month, when

from cratebook.functions.codes import normalize_code
from cratebook.functions.dates import delivery_days
from cratebook.models.line_model import MAX_ITERATIONS, LineModel, ModelSpec
from cratebook.operators.joins import lookup_join
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    SUPPLIER,
    RawTable,
)
from cratebook.workspace import materialize, resolve_output_dir

CUTOFF = "2024-01-01"
DATE_COLUMNS = ("l_shipdate", "l_commitdate", "l_receiptdate")

DELIVERY_DAYS = ModelSpec(
    "delivery_days_model",
    is_classifier=False,
    features=("ship_mode", "distance", "route", "ship_month"),
    tracked_keys=(),
)
LATE_DELIVERY = ModelSpec(
    "late_delivery_model",
    is_classifier=True,
    features=(
        "ship_mode",
        "distance",
        "route",
        "priority",
        "order_month",
        "log_days_promised",
        "log_quantity",
    ),
    tracked_keys=("l_suppkey",),
)
RETURN_RISK = ModelSpec(
    "return_risk_model",
    is_classifier=True,
    features=("product_type", "container", "punctuality"),
    tracked_keys=("l_suppkey", "l_partkey"),
)


def get_lines_with_routes(raw: RawLayer) -> DataFrame:
    """Return current line items enriched with order attributes and supplier-to-customer route features."""
    nations = raw.read(NATION)

    def read_with_location(table: RawTable, nation_key: str, prefix: str) -> DataFrame:
        locations = nations.selectExpr(
            "n_nationkey",
            f"n_nationkey AS {prefix}_nation",
            f"n_regionkey AS {prefix}_region",
        )
        return lookup_join(
            raw.current(table, nation_key), locations, {nation_key: "n_nationkey"}
        )

    orders = raw.current(ORDERS, "o_custkey", "o_orderdate", "o_orderpriority")
    orders = lookup_join(
        orders,
        read_with_location(CUSTOMER, "c_nationkey", "to"),
        {"o_custkey": "c_custkey"},
    )
    lines = raw.current(
        LINEITEM, "l_suppkey", "l_quantity", "l_shipmode", *DATE_COLUMNS
    )
    lines = lookup_join(
        lines,
        read_with_location(SUPPLIER, "s_nationkey", "from"),
        {"l_suppkey": "s_suppkey"},
    )
    distance = expr(
        """CASE WHEN from_nation = to_nation THEN 'domestic' WHEN from_region = to_region THEN 'regional'
        WHEN from_region != to_region THEN 'overseas' ELSE 'unknown' END"""
    )
    return lookup_join(lines, orders, {"l_orderkey": "o_orderkey"}).withColumns(
        {
            "ship_mode": normalize_code("l_shipmode"),
            "distance": distance,
            "route": concat_ws(" ", normalize_code("l_shipmode"), distance),
            "priority": normalize_code("o_orderpriority"),
            "ship_month": month("l_shipdate").cast("string"),
            "order_month": month("o_orderdate").cast("string"),
            # Cap at one year: commit dates decades away are placeholders and carry no extra signal.
            "log_days_promised": expr(
                "log1p(least(greatest(datediff(l_commitdate, o_orderdate), 0), 365))"
            ),
            "log_quantity": expr("log1p(greatest(l_quantity, 0))"),
        }
    )


def _score(
    spec: ModelSpec,
    lines: DataFrame,
    train_filter: Column,
    score_filter: Column,
    out_dir: str | None,
    retrain: bool,
    max_iterations: int,
) -> DataFrame:
    """Score the ``score_filter`` rows with a saved model or one trained on the labelled ``train_filter`` rows."""
    spark = lines.sparkSession
    out_dir = resolve_output_dir(spark, out_dir)
    split_flags = (train_filter & isnotnull("label")).alias(
        "is_example"
    ), score_filter.alias("is_scored")
    lines = materialize(
        lines.select(
            *LINEITEM.key,
            *spec.features,
            *spec.tracked_keys,
            "outcome",
            "label",
            *split_flags,
        )
    )
    if retrain:
        model = LineModel.train(
            spec, lines.filter("is_example"), out_dir, max_iterations
        )
    else:
        model = LineModel.load(spark, spec, out_dir)
    return model.score(lines.filter("is_scored").drop("label"))


def delivery_days_model(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    cutoff: str = CUTOFF,
    retrain: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each line item's days in transit as of its ship date.

    The log-transformed target makes the effects of ship mode, distance and season multiplicative, and
    approximates the median rather than the mean, which is inflated by rare long delays.
    """
    days = when(delivery_days() >= 0, delivery_days())
    lines = get_lines_with_routes(RawLayer(spark, raw_dir)).withColumns(
        {"outcome": days, "label": log1p(days)}
    )
    train_filter = col("l_receiptdate") < cutoff
    score_filter = col("l_shipdate") >= cutoff
    return _score(
        DELIVERY_DAYS,
        lines,
        train_filter,
        score_filter,
        out_dir,
        retrain,
        max_iterations,
    ).selectExpr(
        *LINEITEM.key,
        "outcome AS actual_days",
        "greatest(expm1(estimate), 0) AS predicted_days",
    )


def late_delivery_model(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    cutoff: str = CUTOFF,
    retrain: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each line item's probability of missing its commit date, as of the order date."""
    is_late = col("l_receiptdate") > col("l_commitdate")
    lines = get_lines_with_routes(RawLayer(spark, raw_dir)).withColumns(
        {"outcome": is_late, "label": is_late}
    )
    order_date = col("o_orderdate")
    train_filter = (order_date < cutoff) & (col("l_receiptdate") < cutoff)
    return _score(
        LATE_DELIVERY,
        lines,
        train_filter,
        order_date >= cutoff,
        out_dir,
        retrain,
        max_iterations,
    ).selectExpr(*LINEITEM.key, "outcome AS was_late", "estimate AS late_probability")


def return_risk_model(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    cutoff: str = CUTOFF,
    retrain: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict each line item's probability of being returned, as of its receipt date."""
    raw = RawLayer(spark, raw_dir)
    is_returned = expr(
        "CASE WHEN l_returnflag IN ('A', 'R', 'N') THEN l_returnflag = 'R' END"
    )
    lines = raw.current(
        LINEITEM, "l_partkey", "l_suppkey", *DATE_COLUMNS, outcome=is_returned
    )
    lines = lookup_join(
        lines, raw.current(PART, "p_type", "p_container"), {"l_partkey": "p_partkey"}
    ).withColumns(
        {
            "label": col("outcome"),
            "product_type": normalize_code("p_type"),
            "container": normalize_code("p_container"),
            "punctuality": expr("string(l_receiptdate <= l_commitdate)"),
        }
    )
    train_filter = col("l_receiptdate") < cutoff
    return _score(
        RETURN_RISK,
        lines,
        train_filter,
        ~train_filter,
        out_dir,
        retrain,
        max_iterations,
    ).selectExpr(
        *LINEITEM.key, "outcome AS was_returned", "estimate AS return_probability"
    )

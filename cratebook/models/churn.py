"""Customer churn prediction.

The model is trained on point-in-time customer snapshots taken one and two horizons before the cutoff, whose
churn labels are already known. To avoid leakage, training uses no orders dated on or after the cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    every,
    explode,
    expr,
    lit,
    month,
    when,
)

from cratebook.functions.codes import normalize_code
from cratebook.models.line_model import MAX_ITERATIONS, LineModel, ModelSpec
from cratebook.operators.joins import lookup_join
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, ORDERS
from cratebook.workspace import materialize, resolve_output_dir

HORIZONS_BACK = [0, 1, 2]
# Days added to a customer's tenure to smooth the order rate of new customers.
PRIOR_DAYS = 90
BEHAVIOUR_FEATURES = {
    "log_days_idle": "log1p(days_idle)",
    "log_days_known": "log1p(days_known)",
    "log_orders": "log1p(orders)",
    "log_recent_orders": "log1p(recent_orders)",
    "log_pace": f"ln(orders / (days_known + {PRIOR_DAYS}))",
    "log_orders_missed": f"log1p(days_idle * (orders - 1) / (days_known - days_idle + {PRIOR_DAYS}))",
}
CHURN = ModelSpec(
    "customer_churn_model",
    is_classifier=True,
    features=(*BEHAVIOUR_FEATURES, "segment", "season"),
    tracked_keys=(),
)


def build_customer_snapshots(
    raw: RawLayer, cutoff: str, horizon_months: int
) -> DataFrame:
    """Build customer features as of ``horizons_back`` horizons before ``cutoff``.

    ``churned`` is true if the customer placed no order in the horizon after the snapshot.
    """
    order_date = col("o_orderdate")
    as_of = col("as_of")
    order_age_days = when(order_date < as_of, datediff(as_of, order_date))
    snapshots = (
        raw.current(ORDERS, "o_custkey", "o_orderdate")
        .dropna()
        .withColumn("horizons_back", explode(lit(HORIZONS_BACK)))
        .withColumn(
            "as_of",
            add_months(
                lit(date.fromisoformat(cutoff)), col("horizons_back") * -horizon_months
            ),
        )
        .groupBy(
            "o_custkey", "horizons_back", month(as_of).cast("string").alias("season")
        )
        .agg(
            count(order_age_days).alias("orders"),
            count_if(order_age_days <= 365).alias("recent_orders"),
            F.min(order_age_days).alias("days_idle"),
            F.max(order_age_days).alias("days_known"),
            every(
                (order_date < as_of) | (order_date >= add_months(as_of, horizon_months))
            ).alias("churned"),
        )
        .filter("orders > 0")
        .withColumns(
            {name: expr(formula) for name, formula in BEHAVIOUR_FEATURES.items()}
        )
    )
    return lookup_join(
        snapshots,
        raw.current(CUSTOMER, segment=normalize_code("c_mktsegment")),
        {"o_custkey": "c_custkey"},
    )


def customer_churn_model(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-07-01",
    horizon_months: int = 6,
    retrain: bool = True,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Predict which customers with orders before ``cutoff`` will place none in the ``horizon_months`` after it.

    Returns the churn probability and the actual outcome. If ``retrain`` is false, uses the latest saved model.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    snapshots = materialize(
        build_customer_snapshots(RawLayer(spark, raw_dir), cutoff, horizon_months)
    )
    if retrain:
        examples = snapshots.filter("horizons_back > 0").withColumnRenamed(
            "churned", "label"
        )
        model = LineModel.train(CHURN, examples, out_dir, max_iterations)
    else:
        model = LineModel.load(spark, CHURN, out_dir)
    return model.score(snapshots.filter("horizons_back = 0")).selectExpr(
        "o_custkey", "days_idle", "churned", "estimate AS churn_probability"
    )

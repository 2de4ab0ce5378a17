"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    datediff,
    lit,
    log1p,
    when,
)

from cratebook.functions.money import money_sum_or_zero
from cratebook.parallel import run_parallel
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import ORDERS
from cratebook.workspace import materialize

FEATURES = ["recency_days", "log_orders", "log_spend"]
RESTARTS = 3
MAX_ITERATIONS = 40
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency (days before the latest order in the data), log order count and log spend."""
    price = col("o_totalprice")
    customers = materialize(
        orders.dropna(subset=["o_custkey", "o_orderdate"])
        .groupBy("o_custkey")
        .agg(
            F.max("o_orderdate").alias("last_order"),
            log1p(count("*")).alias("log_orders"),
            log1p(money_sum_or_zero(when(price > 0, price))).alias("log_spend"),
        )
    )
    max_order_date = lit(customers.agg(F.max("last_order")).first()[0]).cast("date")
    return customers.withColumn(
        "recency_days", datediff(max_order_date, "last_order")
    ).select("o_custkey", *FEATURES)


def assign_clusters(features: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` column from the best of several k-means runs on the standardized features."""
    # With no more distinct feature vectors than clusters, skip training and give each its own cluster.
    distinct_rows = features.select(*FEATURES).distinct().take(clusters + 1)
    if len(distinct_rows) <= clusters:
        points = lit(
            sorted([float(value) for value in row] for row in distinct_rows)
        ).cast("array<array<double>>")
        return features.withColumn(
            "cluster", (array_position(points, array(*FEATURES)) - 1).cast("int")
        )

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="traits").transform(
        features
    )
    scaled = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    # Collapse identical vectors into one weighted point so that duplicates cannot become several initial centroids.
    points = materialize(scaled.groupBy("features").count())
    kmeans = KMeans(
        k=clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    models = run_parallel(
        features.sparkSession,
        lambda seed: kmeans.fit(points, {kmeans.seed: seed}),
        range(RESTARTS),
    )
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return best_model.transform(scaled).select(*features.columns, "cluster")


def customer_behaviour_clusters(
    spark: SparkSession, raw_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster customers by order recency, frequency and spend.

    Cluster IDs are arbitrary; interpret each cluster from its members' features.
    """
    orders = RawLayer(spark, raw_dir).current(
        ORDERS, "o_custkey", "o_orderdate", "o_totalprice"
    )
    return assign_clusters(build_customer_features(orders), clusters)

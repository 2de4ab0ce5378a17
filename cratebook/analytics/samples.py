"""Small, reproducible samples of the data lake for testing reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratebook.operators.joins import lookup_join
from cratebook.operators.sampling import stratified_sample
from cratebook.sinks.folders import replace_folders
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM, ORDERS
from cratebook.workspace import materialize, resolve_output_dir


def orders_stratified_sample(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    percent: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample ``percent`` of orders per priority into ``sample_orders``, and their lines into ``sample_lineitems``.

    ``weight`` is the sampling weight: the number of orders each sampled order represents.
    """
    raw = RawLayer(spark, raw_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    version_keys = ["o_orderkey", "o_loaded_at"]
    population = materialize(raw.current(ORDERS, "o_orderpriority", "o_loaded_at"))
    sampled = stratified_sample(
        population, "o_orderpriority", "o_orderkey", percent, seed
    )
    sampled = materialize(sampled.select(*version_keys, "weight"))

    orders = lookup_join(
        raw.read(ORDERS), sampled, version_keys, "inner"
    ).dropDuplicates(version_keys)
    lines = lookup_join(
        raw.read(LINEITEM), sampled, {"l_orderkey": "o_orderkey"}, "left_semi"
    )
    orders, lines = replace_folders(
        spark, out_dir, sample_orders=orders, sample_lineitems=lines
    )

    line_counts = lines.groupBy(col("l_orderkey").alias("o_orderkey")).count()
    return orders.join(line_counts, "o_orderkey", "left").selectExpr(
        "o_orderkey",
        "o_orderpriority",
        "o_totalprice",
        "weight",
        "coalesce(count, 0) AS line_rows",
    )

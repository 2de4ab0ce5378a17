"""Demand and supply per nation, read from the published marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from cratebook.functions.money import money_sum_or_zero
from cratebook.marts.batch import run_batch
from cratebook.marts.reports import (
    CUSTOMERS_MART,
    ORDERS_MART,
    PARTS_MART,
    SUPPLIERS_MART,
    Mart,
)
from cratebook.operators.unions import union_all
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sources.raw import RawLayer
from cratebook.workspace import resolve_output_dir

# Scorecard column name for each mart's count.
COUNT_COLUMNS = {
    ORDERS_MART: "orders_count",
    CUSTOMERS_MART: "customers",
    SUPPLIERS_MART: "suppliers",
    PARTS_MART: "products",
}


def score_nations(spark: SparkSession, schema: str = MART_SCHEMA) -> DataFrame:
    """Return one row per nation found in any of the four marts. Null nations are grouped into a single row."""

    def read_mart(mart: Mart) -> DataFrame:
        return ExternalTable(spark, schema, mart.name).read()

    revenue = money_sum_or_zero("sum_order_price")
    counts = (
        coalesce(F.sum(mart.count_column), lit(0)).alias(name)
        for mart, name in COUNT_COLUMNS.items()
    )
    by_nation = union_all(map(read_mart, COUNT_COLUMNS)).groupBy(
        col("N_NAME").alias("n_name")
    )
    revenue_share = try_divide("revenue", read_mart(ORDERS_MART).agg(revenue).scalar())
    return by_nation.agg(*counts, revenue.alias("revenue")).select(
        "n_name",
        "orders_count",
        "revenue",
        "customers",
        "suppliers",
        "products",
        revenue_share.alias("revenue_share"),
    )


def nation_scorecard(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
) -> DataFrame:
    """Publish the orders, customers, suppliers and parts marts and combine them into one row per nation.

    Metrics are summed over the marts' groups, so duplicate rows are counted the same way as in the marts.
    """
    run_batch(
        RawLayer(spark, raw_dir),
        resolve_output_dir(spark, out_dir),
        tuple(COUNT_COLUMNS),
        schema=schema,
    )
    return score_nations(spark, schema)

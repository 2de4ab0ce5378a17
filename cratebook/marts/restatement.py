"""Publish a new version of a mart and report which previously reported metrics changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from cratebook.functions.dates import timestamp_ntz_literal, month_key
from cratebook.functions.money import to_cents
from cratebook.marts.reports import ORDERS_MART
from cratebook.operators.unions import union_all
from cratebook.plans.orders import GROUP_COLUMNS
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sinks.versions import get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.workspace import resolve_output_dir


def find_restated_groups(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the groups whose count or sum (to the cent) differs between two versions of the orders mart."""

    def prefix_metrics(mart_df: DataFrame, prefix: str) -> DataFrame:
        keys = (f"{column} AS {column.lower()}" for column in GROUP_COLUMNS)
        return mart_df.selectExpr(
            *keys, f"orders_count AS {prefix}_count", f"sum_order_price AS {prefix}_sum"
        )

    group_columns = [column.lower() for column in GROUP_COLUMNS]
    metric_columns = ("old_count", "new_count", "old_sum", "new_sum")
    combined = union_all([prefix_metrics(old_df, "old"), prefix_metrics(new_df, "new")])
    compared = combined.groupBy(*group_columns).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    is_changed = (col("old_count") != col("new_count")) | ~to_cents(
        "old_sum"
    ).eqNullSafe(to_cents("new_sum"))
    change_type = (
        when(isnull("old_count"), "added")
        .when(isnull("new_count"), "removed")
        .when(is_changed, "changed")
    )
    return compared.select(
        *group_columns, change_type.alias("change"), *metric_columns
    ).filter("change IS NOT NULL")


def orders_mart_restatement(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    reported_on: str = "2024-07-01",
) -> DataFrame:
    """List the order metrics that have changed since they were reported on ``reported_on``.

    Publishes ``orders_restated`` from the raw data as of that date, then replaces it with the current
    version. The month of ``reported_on`` and later months had not been reported, so they are excluded.
    """
    raw = RawLayer(spark, raw_dir)
    table = get_versioned_table(
        spark, resolve_output_dir(spark, out_dir), schema, "orders_restated"
    )
    reports = map(ORDERS_MART.report, (raw.as_of(reported_on), raw))
    old_df, new_df = (
        table.publish(ORDERS_MART.in_file_order(report)) for report in reports
    )
    month = col("o_month")
    return find_restated_groups(old_df, new_df).filter(
        month.isNull() | (month < month_key(timestamp_ntz_literal(reported_on)))
    )

"""Detect missing, partial or duplicated loads from daily row counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from cratebook.functions.medians import sketched_median
from cratebook.operators.unions import union_all
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import VERSIONED_TABLES
from cratebook.workspace import materialize

# A daily count is anomalous if it deviates from the baseline by this factor and this many Poisson standard deviations.
ANOMALY_RATIO_THRESHOLD = 1.75
ANOMALY_DEVIATION_THRESHOLD = 4


def load_volume_audit(
    spark: SparkSession, raw_dir: str, usual_days: int = 28
) -> DataFrame:
    """Flag days when a raw table's load is missing, low or high compared with its last ``usual_days`` load days.

    Days without a load are listed up to the latest load of any table, so stalled feeds are also detected.
    They are excluded from ``usual_rows``, so an outage of any length never becomes the baseline. For a
    table that does not normally load daily, the baseline on such days is zero.
    """
    loads_df = union_all(
        df.select(
            lit(table.name).alias("table_name"), to_date(table.loaded_at).alias("day")
        )
        for table, df in RawLayer(spark, raw_dir).read_all(VERSIONED_TABLES).items()
    )
    # Aggregate to one row per table and day so that window partitions are bounded by the number of days.
    daily_counts_df = materialize(loads_df.groupBy("table_name", "day").count())
    window = Window.partitionBy("table_name").orderBy("day")
    gap_end = coalesce(
        lead("day").over(window) - 1, daily_counts_df.agg(F.max("day")).scalar()
    )
    prior_window = window.rowsBetween(-usual_days, -1)
    inclusive_window = window.rowsBetween(1 - usual_days, 0)
    is_daily_feed = sketched_median("pause").over(inclusive_window) == 1
    baselines_df = daily_counts_df.withColumn(
        "pause", datediff("day", lag("day").over(window))
    ).withColumns(
        {
            "usual_before": sketched_median("count").over(prior_window),
            "usual_after": when(
                is_daily_feed, sketched_median("count").over(inclusive_window)
            ).otherwise(0),
        }
    )

    row_count = col("loaded_rows")
    baseline = col("usual_rows")
    is_significant = F.pow(
        row_count - baseline, 2
    ) > ANOMALY_DEVIATION_THRESHOLD**2 * greatest(baseline, lit(1))
    finding = (
        when(is_significant & (row_count == 0), "missing")
        .when(is_significant & (row_count * ANOMALY_RATIO_THRESHOLD < baseline), "low")
        .when(is_significant & (row_count > baseline * ANOMALY_RATIO_THRESHOLD), "high")
        .otherwise("ok")
    )
    return (
        baselines_df.withColumn("covered", sequence("day", gap_end))
        .withColumn("load_day", explode("covered"))
        .selectExpr(
            "table_name",
            "load_day",
            "if(load_day = day, count, 0) AS loaded_rows",
            "if(load_day = day, usual_before, usual_after) AS usual_rows",
        )
        .withColumn("finding", finding)
    )

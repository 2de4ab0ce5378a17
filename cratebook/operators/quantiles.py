"""Exact, non-interpolated quantiles for groups of any size, with optional frequency weights."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, log1p, signum, when

from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

# Predicate on (cumulative count, total count) that is true once the target rank is reached.
RankFunction = Callable[[Column, Column], Column]

BUCKETS_PER_LOG_UNIT = 512


def percentile(percent: int) -> RankFunction:
    """Return a predicate for rank ``ceil(percent * n / 100)`` of n values in ascending order."""
    return lambda counted, total: counted * 100 >= total * percent


def least_value(counted: Column, total: Column) -> Column:
    """Check whether the cumulative count has reached rank 1, the minimum."""
    return counted > 0


def lower_median(counted: Column, total: Column) -> Column:
    """Check whether the cumulative count has reached rank ``ceil(total / 2)`` in ascending order."""
    return counted * 2 >= total


def upper_median(counted: Column, total: Column) -> Column:
    """Check whether the cumulative count has reached rank ``floor(total / 2) + 1`` in ascending order."""
    return counted * 2 > total


def with_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count ``counted`` and the group total ``value_count`` to a histogram.

    ``histogram_df`` has one ``weight`` per group and value. A single task processes each group's
    histogram, so ``value_col`` must have bounded cardinality, such as days.
    """
    partition_sql = ", ".join(f"`{name}`" for name in group_cols)
    window_prefix = f"PARTITION BY {partition_sql} ORDER BY `{value_col}` ROWS BETWEEN UNBOUNDED PRECEDING"
    return histogram_df.selectExpr(
        "*",
        f"sum(weight) OVER ({window_prefix} AND CURRENT ROW) AS counted",
        f"sum(weight) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS value_count",
    )


def values_at_ranks(value_col: str, ranks: Mapping[str, RankFunction]) -> list[Column]:
    """Build aggregates that select ``value_col`` at each named rank from a cumulative histogram."""
    counted = col("counted")
    total = col("value_count")
    return [
        F.min(when(rank_reached(counted, total), col(value_col))).alias(name)
        for name, rank_reached in ranks.items()
    ]


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
    times: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and the value at each named rank for every group with a non-null ``value_col``.

    ``times`` optionally names a frequency weight column; by default each row counts once.

    The first pass counts values in logarithmic buckets about 0.2% wide and finds the buckets containing
    the ranks. A group has few buckets regardless of its size. The second pass sorts only the distinct
    values in those buckets. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.filter(isnotnull(value_col)).withColumn("band", bucket)
    bucket_keys = [*group_cols, "band"]
    weight = (F.sum(times) if times else count("*")).alias("weight")

    bucket_counts_df = with_cumulative_counts(
        bucketed_df.groupBy(*bucket_keys).agg(weight), group_cols, "band"
    )
    counted = col("counted")
    total = col("value_count")
    preceding_count = counted - col("weight")
    contains_rank = reduce(
        operator.or_,
        (
            rank_reached(counted, total) & ~rank_reached(preceding_count, total)
            for rank_reached in ranks.values()
        ),
    )
    target_buckets_df = materialize(
        bucket_counts_df.filter(contains_rank).select(
            *bucket_keys, preceding_count.alias("below"), "value_count"
        )
    )

    candidates_df = lookup_join(
        bucketed_df, target_buckets_df, bucket_keys, "inner", null_safe=True
    )
    histogram_df = candidates_df.groupBy(
        *bucket_keys, "below", "value_count", value_col
    ).agg(weight)
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        histogram_df.withColumn(
            "counted", col("below") + F.sum("weight").over(bucket_window)
        )
        .groupBy(*group_cols, "value_count")
        .agg(*values_at_ranks(value_col, ranks))
    )

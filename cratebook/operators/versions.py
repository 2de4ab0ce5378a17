"""Deduplication and point-in-time lookups for versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    expr,
    first,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
)


def get_latest_records(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``key_cols`` and ``value_cols``, including nulls, from each key's row with the greatest ``order_col``.

    Tied rows must be exact duplicates. Partial aggregation reduces the data before the shuffle, however
    many versions a key has. This is fastest when ``value_cols`` has no string columns, because Spark then
    uses hash aggregation instead of sorting. Any extra ``aggregates`` cover all versions of the key.
    """
    if not value_cols and not aggregates:
        return df.select(*key_cols).distinct()
    grouped = df.groupBy(*key_cols)
    dtypes = dict(df.dtypes)
    if any(dtypes[name] == "string" for name in value_cols):
        latest_df = grouped.agg(
            max_by(struct(*value_cols), order_col).alias("_latest"), *aggregates
        )
        return latest_df.select(
            *key_cols, "_latest.*", *latest_df.columns[len(key_cols) + 1 :]
        )
    return grouped.agg(
        *(expr(f"max_by(`{name}`, `{order_col}`) AS `{name}`") for name in value_cols),
        *aggregates,
    )


def get_daily_versions(
    df: DataFrame, key_cols: Sequence[str], loaded_at: str, value: str
) -> DataFrame:
    """Return the first (``opening``) and last (``closing``) ``value`` per key and load ``day``, as structs."""
    version = struct(value)
    return df.groupBy(*key_cols, to_date(loaded_at).alias("day")).agg(
        min_by(version, loaded_at).alias("opening"),
        max_by(version, loaded_at).alias("closing"),
    )


def as_of_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key_cols: Sequence[str],
    *,
    day: str,
    loaded_at: str,
    value: str,
    backdate_first: bool = False,
) -> DataFrame:
    """Add ``value`` to each fact from the latest version of its key loaded on or before ``day``.

    Facts without such a version get null, or the key's first version if ``backdate_first`` is set.
    Both sides are unioned into one timeline per key, which avoids join fan-out. Pre-aggregate the facts
    by key and day so that each timeline's size is bounded by the date range, even for a hot key.
    """
    daily_versions_df = get_daily_versions(
        versions_df, key_cols, loaded_at, value
    ).withColumnRenamed("day", day)
    timeline_df = facts_df.withColumn("_is_fact", lit(True)).unionByName(
        daily_versions_df, allowMissingColumns=True
    )
    window = Window.partitionBy(*key_cols).orderBy(
        asc_nulls_first(day), asc_nulls_first("_is_fact")
    )
    effective_version = last("closing", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if backdate_first:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        effective_version = coalesce(
            effective_version, first("opening", ignorenulls=True).over(unbounded_window)
        )
    return (
        timeline_df.withColumn(value, effective_version[value])
        .filter("_is_fact")
        .select(*facts_df.columns, value)
    )

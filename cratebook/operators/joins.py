"""Skew-tolerant equi-joins that split hot keys across multiple tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

JoinKeys = str | Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    ``on`` names the join keys, or maps columns of ``df`` to columns of ``lookup_df``. The lookup side's
    keys are dropped. With ``null_safe``, null keys match each other.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if both sides come directly from a shuffle and nothing downstream relies
    on the join's partitioning. That excludes the most common case here: a dimension just deduplicated
    to one row per key. Joining on ``greatest(key, key)`` instead of ``key`` returns the same rows but
    forces dedicated shuffles for this join, so the skew join optimization always applies.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    key_aliases = {right: f"_key_{right}" for right in on.values()}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{_opaque_column_expr(left)} {equality_op} {_opaque_column_expr(key_aliases[right])}"
        for left, right in on.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def _opaque_column_expr(name: str) -> str:
    return f"greatest(`{name}`, `{name}`)"


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, without sending a whole group to one task as a window would.

    Null is a valid group key. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    totals_df = df.groupBy(*group_cols).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(df, totals_df, group_cols, null_safe=True)

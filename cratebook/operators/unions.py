"""DataFrame union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct_keys(
    df: DataFrame, group_cols: Sequence[str], key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Union one row per group and distinct ``key_col`` with the ``value_cols`` of every input row.

    A plain count of ``key_col`` then gives the distinct count. If a distinct count and a median shared an
    aggregation, Spark would build and shuffle a quantile sketch for every key and merge them one by one.
    """
    return union_all(
        [
            df.select(*group_cols, key_col).distinct(),
            df.select(*group_cols, *value_cols),
        ]
    )

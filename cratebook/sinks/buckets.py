"""Keyed Parquet tables where a merge rewrites only the buckets containing updated keys."""

from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from cratebook.files import Files
from cratebook.sinks.folders import (
    commit_staged_partitions,
    replace_folder,
    replace_partitions,
)

BUCKET_COLUMN = "key_bucket"
# Bucket width grows from 65,536 keys near zero to 3% of the key's magnitude. All bigints fit in under 2,000 buckets.
MIN_BUCKET_WIDTH = 1 << 16
BUCKETS_PER_E_FOLD = 32


def key_bucket(key: str) -> Column:
    """Map an integer key to a bucket. Buckets are contiguous key ranges, so recent keys fall in few buckets.

    Ranges widen as the key grows. With sequential keys, each bucket therefore holds a small fraction of
    the table at any size, and no bucket layout has to be configured or stored.
    """
    numeric_key = f"double(coalesce(`{key}`, 0))"
    log_scaled_key = f"signum({numeric_key}) * log1p(abs({numeric_key}) / {MIN_BUCKET_WIDTH * BUCKETS_PER_E_FOLD})"
    return expr(f"int(floor({log_scaled_key} * {BUCKETS_PER_E_FOLD}))")


def assign_write_task(
    key: str,
    bucket_sizes: Mapping[int, int],
    num_tasks: int,
    *hash_columns: Column | str,
) -> Column:
    """Assign each row to one of ``num_tasks`` balanced write tasks, given the ``bucket_sizes`` for ``key``.

    Each task writes adjacent buckets. A bucket that spans several tasks is split among them by a hash of
    ``hash_columns``. Unlike range partitioning, this needs no extra sampling pass over the rows.
    """
    buckets = range(min(bucket_sizes, default=0), max(bucket_sizes, default=0) + 1)
    total_rows = sum(bucket_sizes.values()) or 1
    row_offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in buckets), initial=0
    )
    boundaries = lit([offset * num_tasks / total_rows for offset in row_offsets])
    bucket_index = key_bucket(key) - buckets.start
    hash_fraction = F.hash(*hash_columns) / 2**32 + 0.5
    return (
        boundaries[bucket_index] * (1 - hash_fraction)
        + boundaries[bucket_index + 1] * hash_fraction
    ).cast("int")


class BucketedTable:
    """A table with one row per ``key`` and one folder per key bucket. Concurrent writers are not supported.

    Set ``clustered`` to skip the write shuffle when the input is already in balanced partitions of few buckets each.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        key: str,
        clustered: bool = False,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(f"{columns}, {BUCKET_COLUMN} int")
        self._spark = spark
        self._key = key
        self._clustered = clustered

    def exists(self) -> bool:
        return Files(self._spark, self.folder).exists(self.folder)

    def create(self, df: DataFrame) -> None:
        bucketed_df = df.withColumn(BUCKET_COLUMN, key_bucket(self._key))
        replace_folder(
            bucketed_df,
            self.folder,
            BUCKET_COLUMN,
            [self._key],
            clustered=self._clustered,
        )

    def read(self) -> DataFrame:
        return self._buckets().drop(BUCKET_COLUMN)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the buckets affected by ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

        ``merge_fn`` must preserve every key, soft-deleting rows rather than dropping them. ``updates_df`` is
        evaluated more than once. Any interrupted merge is completed first.
        """
        commit_staged_partitions(self._spark, self.folder)
        bucket = key_bucket(self._key)
        affected_buckets = updates_df.agg(collect_set(bucket)).first()[
            0
        ]  # Collects fewer than 2,000 bucket IDs
        if affected_buckets:
            existing_df = (
                self._buckets()
                .filter(col(BUCKET_COLUMN).isin(affected_buckets))
                .drop(BUCKET_COLUMN)
            )
            merged_df = merge_fn(existing_df, updates_df).withColumn(
                BUCKET_COLUMN, bucket
            )
            replace_partitions(
                merged_df, self.folder, BUCKET_COLUMN, [self._key], self._clustered
            )

    def _buckets(self) -> DataFrame:
        return self._spark.read.schema(self.schema).parquet(self.folder)

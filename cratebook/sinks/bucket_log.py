"""Bucketed Parquet tables where each micro-batch reads and writes only the affected buckets.

A batch writes its buckets to a new folder, then commits a small manifest listing the segments of every
bucket. As with :class:`~cratebook.sinks.batches.BatchLog`, each batch builds on the commits of earlier batches,
so replaying a batch after a crash is idempotent.
"""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from cratebook import files
from cratebook.files import Files
from cratebook.operators.joins import lookup_join
from cratebook.sinks.folders import write_new
from cratebook.workspace import generate_unique_name

BUCKET_COLUMN = "bucket"
MANIFESTS_DIR = "_manifests"
MANIFEST_NAME_PATTERN = re.compile(r"(\d+)-")
# A bucket with more than this many segments is compacted into one.
MAX_PIECES = 32

Manifest = dict[int, list[str]]


class BucketLog:
    """A table partitioned by the non-null integer expression ``bucket``, with up to a few thousand buckets."""

    def __init__(self, spark: SparkSession, folder: str, columns: str, bucket: Column):
        self.bucket = bucket
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(columns)
        self._files = Files(spark, folder)

    def buckets_of(self, df: DataFrame) -> list[int]:
        return df.agg(collect_set(self.bucket)).first()[0]

    def read(
        self, buckets: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``buckets`` (all by default) in their current state, or as of just before batch ``before``."""
        return self._scan(self._manifest(before), buckets)

    def append(self, batch_id: int, df: DataFrame) -> tuple[DataFrame, list[int]]:
        """Append ``df`` as batch ``batch_id`` and return the written rows and their buckets."""
        manifest, new_segments = self._manifest(batch_id), self._write(df)
        manifest |= {
            bucket: manifest.get(bucket, []) + segments
            for bucket, segments in new_segments.items()
        }
        if buckets_to_compact := [
            bucket for bucket in new_segments if len(manifest[bucket]) > MAX_PIECES
        ]:
            manifest |= self._write(self._scan(manifest, buckets_to_compact))
        self._commit(batch_id, manifest)
        return self._scan(new_segments), list(new_segments)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the buckets present in ``df`` with its rows."""
        self._commit(batch_id, self._manifest(batch_id) | self._write(df))

    def upsert(
        self, batch_id: int, df: DataFrame, keys_df: DataFrame, buckets: Sequence[int]
    ) -> None:
        """Replace the existing rows that match ``keys_df`` with ``df``. All matching rows must be in ``buckets``."""
        unchanged_df = lookup_join(
            self.read(buckets, before=batch_id), keys_df, keys_df.columns, "left_anti"
        )
        self.replace(batch_id, unchanged_df.unionByName(df))

    def _write(self, df: DataFrame) -> Manifest:
        segment = generate_unique_name()
        write_new(
            df.to(self._schema).withColumn(BUCKET_COLUMN, self.bucket),
            files.join(self._folder, segment),
            BUCKET_COLUMN,
        )
        partitions = (
            name.partition("=")
            for name in self._files.names(files.join(self._folder, segment))
        )
        return {
            int(bucket): [segment]
            for column, _, bucket in partitions
            if column == BUCKET_COLUMN
        }

    def _commit(self, batch_id: int, manifest: Manifest) -> None:
        name = f"{batch_id:010d}-{generate_unique_name()}"
        self._files.write_text(
            files.join(self._folder, MANIFESTS_DIR, name), json.dumps(manifest)
        )

    def _manifest(self, before: int | None) -> Manifest:
        for name in reversed(
            self._files.names(files.join(self._folder, MANIFESTS_DIR))
        ):
            if (match := MANIFEST_NAME_PATTERN.match(name)) and (
                before is None or int(match[1]) < before
            ):
                raw_manifest = json.loads(
                    self._files.read_text(files.join(self._folder, MANIFESTS_DIR, name))
                )
                return {
                    int(bucket): segments for bucket, segments in raw_manifest.items()
                }
        return {}

    def _scan(
        self, manifest: Manifest, buckets: Collection[int] | None = None
    ) -> DataFrame:
        folders = [
            files.join(self._folder, segment, f"{BUCKET_COLUMN}={bucket}")
            for bucket in (manifest if buckets is None else buckets)
            for segment in manifest.get(bucket, [])
        ]
        if not folders:
            return self._spark.range(0).limit(0).to(self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

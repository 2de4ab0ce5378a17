"""Shared streaming job infrastructure: file sources, plus a checkpoint and output tables in one directory.

A job processes the files that have arrived since its last run and then stops. When rerun with the same
output directory, it resumes from its checkpoint. No job uses a watermark: rows arrive up to a year late
and none may be dropped.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratebook import files
from cratebook.files import Files
from cratebook.sinks.batches import BatchLog, UpsertTable
from cratebook.sinks.bucket_log import BucketLog
from cratebook.sinks.folders import replace_folder
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import RawTable
from cratebook.workspace import resolve_output_dir

# Split the initial backlog into roughly this many batches so that a failure does not lose all progress.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000
MAX_ROWS_PER_REPLAYED_FILE = 25_000


class StreamJob:
    """Sources and output tables for the streaming job ``name``."""

    def __init__(
        self, spark: SparkSession, raw_dir: str, out_dir: str | None, name: str
    ):
        self.raw = RawLayer(spark, raw_dir)
        self._spark = spark
        self._folder = files.join(resolve_output_dir(spark, out_dir), name)

    def path(self, name: str) -> str:
        return files.join(self._folder, name)

    def log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self._spark, self.path(name), schema)

    def table(self, name: str, schema: str, key: Sequence[str]) -> UpsertTable:
        return UpsertTable(self._spark, self.path(name), schema, key)

    def buckets(self, name: str, schema: str, bucket_expr: Column) -> BucketLog:
        return BucketLog(self._spark, self.path(name), schema, bucket_expr)

    def arrivals(self, table: RawTable, *columns: str) -> DataFrame:
        """Read a raw table's directory as a file stream, selecting ``columns`` (all by default)."""
        full_schema = StructType.fromDDL(table.schema)
        schema = (
            StructType([full_schema[name] for name in columns])
            if columns
            else full_schema
        )
        source_dir = self._inbox(table, schema)
        file_count = len(
            self._spark.read.schema(schema).parquet(source_dir).inputFiles()
        )
        files_per_batch = min(
            max(math.ceil(file_count / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(schema).parquet(source_dir)

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[int, DataFrame], object],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch(batch_id, batch_df)`` for each new micro-batch, blocking until all are done."""
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(lambda batch_df, batch_id: process_batch(batch_id, batch_df))
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _inbox(self, table: RawTable, schema: StructType) -> str:
        """Return the stream's source directory. A single-file export is replayed from a multi-file copy.

        The copy is made once per output directory. Only directory-based tables can receive new rows, so
        an export that has changed since it was copied raises ``ValueError``.
        """
        path = self.raw.path(table)
        source_fs = Files(self._spark, path)
        output_fs = Files(self._spark, self._folder)
        if not source_fs.is_file(path):
            return path
        replay_dir = self.path(f"{table.name}_replay")
        stamp_path = self.path(f"{table.name}_replayed_export")
        if output_fs.exists(replay_dir) and output_fs.read_text(
            stamp_path
        ) != source_fs.stamp(path):
            raise ValueError(
                f"{path} has changed since it was replayed; deliver into a folder, or use a new output"
            )
        if not output_fs.exists(replay_dir):
            output_fs.write_text(stamp_path, source_fs.stamp(path))
            export_df = self._spark.read.schema(schema).parquet(path)
            rows_per_file = min(
                math.ceil(export_df.count() / BACKLOG_BATCHES),
                MAX_ROWS_PER_REPLAYED_FILE,
            )
            replace_folder(export_df, replay_dir, rows_per_file=rows_per_file)
        return replay_dir

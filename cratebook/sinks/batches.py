"""Parquet tables with exactly-once writes for streaming micro-batches.

Each batch attempt writes to its own folder, which becomes visible only once it has a commit marker.
Readers use one attempt per batch, so a batch that Spark replays after a crash is simply written again.
It cannot be skipped, because streaming state advances only if all rows of the batch are computed.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cratebook import files
from cratebook.files import Files
from cratebook.operators.versions import get_latest_records
from cratebook.sinks.folders import COMMIT_MARKER, write_new
from cratebook.workspace import generate_unique_name

# Commit kinds. A batch's snapshot includes its appended rows, and its folder name sorts after the append's.
APPENDED = "appended"
SNAPSHOT = "snapshot"
ATTEMPT_NAME_PATTERN = re.compile(rf"(\d+)-({APPENDED}|{SNAPSHOT})-")
BATCHES_PER_SNAPSHOT = 100


class Commit(NamedTuple):
    batch: int
    kind: str
    folder: str


class BatchLog:
    """A table stored as its latest snapshot plus the rows appended by later batches."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(columns)
        self._files = Files(spark, folder)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append ``df`` as batch ``batch_id`` and read back the written rows."""
        return self._scan([self._commit(batch_id, APPENDED, df)])

    def replace(self, batch_id: int, df: DataFrame) -> str:
        """Write ``df`` as a full snapshot as of ``batch_id`` and return the snapshot folder."""
        return self._commit(batch_id, SNAPSHOT, df)

    def compact_if_due(
        self, batch_id: int, compact_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Periodically compact the table into a snapshot with ``compact_fn``, bounding the folders a reader opens."""
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.replace(batch_id, compact_fn(self.read()))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch ``before``."""
        return self._scan(self.folders(before))

    def folders(self, before: int | None = None) -> list[str]:
        """Return the folders that :meth:`read` scans, newest first."""
        folders = []
        for commit in self._newest_commits():
            if before is None or commit.batch < before:
                folders.append(commit.folder)
                if commit.kind == SNAPSHOT:
                    break
        return folders

    def _commit(self, batch_id: int, kind: str, df: DataFrame) -> str:
        folder = files.join(
            self._folder, f"{batch_id:010d}-{kind}-{generate_unique_name()}"
        )
        write_new(df.to(self._schema), folder)
        return folder

    def _newest_commits(self) -> Iterator[Commit]:
        """Yield the latest committed attempt for each batch and kind, newest first."""
        last_yielded = None
        for name in reversed(self._files.names(self._folder)):
            if not (match := ATTEMPT_NAME_PATTERN.match(name)):
                continue
            batch_id, kind = match.groups()
            folder = files.join(self._folder, name)
            if (batch_id, kind) != last_yielded and self._files.exists(
                files.join(folder, COMMIT_MARKER)
            ):
                last_yielded = (batch_id, kind)
                yield Commit(int(batch_id), kind, folder)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._spark.range(0).limit(0).to(self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)


class UpsertTable:
    """A merge-on-read table: batches write only changed rows, and reads return the latest row per ``key``."""

    def __init__(
        self, spark: SparkSession, folder: str, columns: str, key: Sequence[str]
    ):
        self._log = BatchLog(spark, folder, f"{columns}, batch bigint")
        self._key = key
        self._values = [
            name for name in StructType.fromDDL(columns).names if name not in key
        ]

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        self._log.append(batch_id, df.withColumn("batch", lit(batch_id)))
        self._log.compact_if_due(
            batch_id,
            lambda log_df: self._newest(log_df).withColumn("batch", lit(batch_id)),
        )

    def read(self) -> DataFrame:
        return self._newest(self._log.read())

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._key, "batch", self._values)

"""Store token ids as Parquet list columns, laid out for selective reads.

``documents`` holds one file per shard, sorted by ``doc_id`` within and across shards. Small row groups
and page indexes let readers skip unneeded documents, and reading only lengths never scans the token
ids. ``shards`` holds each shard's offset in the global token stream; it is written last, so a store is
readable only once it is complete.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from cratebook import files
from cratebook.llm.corpus import (
    broadcast_model,
    iter_text_chunks,
    configure_arrow_batch_size,
    sanitized_text,
)
from cratebook.llm.encoder import Encoder

DOCUMENT_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
SHARD_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
# Large enough for a whole batch, because each distinct word is looked up once per chunk.
ENCODING_CHUNK_BYTES = 1 << 22


@dataclass(frozen=True)
class StorageLayout:
    """Parquet write settings for a token store.

    ``encoding`` applies to the token ids: ``dictionary`` (best for subword ids) or ``delta``.
    Other columns are always delta-encoded.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",  # delta-encodes integer columns that have no dictionary
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.column.statistics.enabled#ids.list.element": False,  # queries never filter on token ids
            "parquet.size.statistics.enabled#ids.list.element": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader and writer for the token files under ``folder``, which may be any URI that Spark supports."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each ``text`` in ``docs`` without truncation, append ``eos_id``, and write the ids to a new folder.

        A null text is treated as empty and yields only the EOS token. Duplicate rows are kept. Rows are sorted
        by ``doc_id`` (nulls first), with ties broken by text hash. Empty input produces an empty store.
        ``tokenizer_file`` is read on the driver and broadcast to the executors.
        """
        configure_arrow_batch_size(self.spark)
        encoder = broadcast_model(
            self.spark, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            os.environ["TOKENIZERS_PARALLELISM"] = (
                "false"  # each task has only one core
            )
            tokens_written = 0
            for chunk in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
                ids = encoder.value.encode(chunk["text"], eos_id)
                offsets = tokens_written + ids.offsets.to_numpy().astype("int64")
                tokens_written = offsets[-1]
                spans = {
                    "shard": chunk["shard"],
                    "shard_offset": offsets[:-1],
                    "n_tokens": offsets[1:] - offsets[:-1],
                }
                yield pa.record_batch({"doc_id": chunk["doc_id"], **spans, "ids": ids})

        texts = docs.select(
            col("doc_id").cast("bigint"),
            sanitized_text(),
            xxhash64("text").alias("tie"),
        )
        shards = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        encoded = shards.withColumn("shard", spark_partition_id()).mapInArrow(
            encode, DOCUMENT_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(
            files.join(self.folder, "documents")
        )

        shard_sizes = (
            self._documents()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
            "shard_tokens"
        )  # one row per file
        shard_sizes.withColumn("shard_start", shard_start).write.parquet(
            files.join(self.folder, "shards")
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the document's offset in the token stream), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` and column projections are pushed down to the Parquet scan.
        """
        return self._placed(self._documents(), self._shards())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Like :meth:`read`, but return only the ids in the range ``[start, stop)`` of the token stream."""
        shards = self._shards().filter(
            f"shard_start < {stop:d} AND shard_start + shard_tokens > {start:d}"
        )
        min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
        docs = self._placed(
            self._documents().filter(col("shard").between(min_shard, max_shard)), shards
        )
        begin = greatest("start", lit(start))
        end = least(expr("start + n_tokens"), lit(stop))
        overlapping = docs.filter(begin < end)
        min_doc_id, max_doc_id = overlapping.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        return overlapping.filter(
            col("doc_id").between(min_doc_id, max_doc_id) | col("doc_id").isNull()
        ).select(
            "doc_id",
            begin.alias("start"),
            (end - begin).alias("n_tokens"),
            F.slice(
                "ids", (begin - col("start") + 1).cast("int"), (end - begin).cast("int")
            ).alias("ids"),
        )

    @staticmethod
    def _placed(documents: DataFrame, shards: DataFrame) -> DataFrame:
        joined = documents.join(
            broadcast(shards), "shard"
        )  # small enough to broadcast: one row per file
        return joined.selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(DOCUMENT_SCHEMA).parquet(
            files.join(self.folder, "documents")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(
            files.join(self.folder, "shards")
        )

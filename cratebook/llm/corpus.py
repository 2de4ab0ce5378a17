"""Helpers for processing a text corpus in Arrow batches and joining small per-document results back to it."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratebook.operators.joins import lookup_join

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20
# Bytes of text a task processes at a time. A single longer text is still processed whole.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 1 << 10
MAX_BROADCAST_ROWS = 1_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key() -> dict[str, Column]:
    """Return a composite key that identifies documents even when an id is null or shared by several texts."""
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


class _PickleByValue:
    """Wrapper that unpickles as ``value`` even where its class cannot be imported."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size ``model`` together with its code, so each worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default suits short rows. With texts, batches reach 64 MB, and both the JVM and the Python worker
    hold several off-heap copies of each. Rows are never split, so the batch size does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries so working memory scales with the longest text, not the batch size."""
    for batch in batches:
        byte_ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            stop = np.searchsorted(
                byte_ends,
                (byte_ends[start - 1] if start else 0) + chunk_bytes,
                side="right",
            )
            n_rows = int(np.clip(stop - start, 1, CHUNK_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows
    pa.default_memory_pool().release_unused()  # this worker may sit idle while the next stage's workers run


def map_texts(
    docs: DataFrame,
    map_fn: Callable[[pa.Array], Sequence],
    columns: str,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``map_fn`` to the texts and return the ``keep`` columns and computed ``columns`` for each input row."""
    configure_arrow_batch_size(docs.sparkSession)
    input_df = docs.select(*keep, sanitized_text())
    schema = StructType([*input_df.schema[:-1], *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                [*chunk.columns[:-1], *map_fn(chunk["text"])], schema=arrow_schema
            )

    return input_df.mapInArrow(map_partition, schema)


def compute_bucket_counts(
    docs: DataFrame, bucket_fn: Callable[[pa.Array], np.ndarray], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` emits each bucket index across all texts. Only per-task totals are shuffled."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_counts = np.zeros(n_buckets, np.int64)
        for chunk in iter_text_chunks(batches):
            np.add.at(task_counts, bucket_fn(chunk["text"]), 1)
        nonzero_buckets = np.flatnonzero(task_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "seen": task_counts[nonzero_buckets]}
        )

    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_partition, "bucket bigint, seen bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the rows of ``docs`` for a deterministic sample of up to ``max_examples`` ids from ``labels``."""
    ids = labels.select("doc_id").dropna().distinct()
    # Pre-filter by hash so the total number of rows sent to the global limit stays close to the sample size.
    candidate_ids = ids.where(
        pmod(xxhash64("doc_id"), lit(max(ids.count(), 1))) < 2 * max_examples
    )
    sampled_ids = candidate_ids.orderBy(xxhash64("doc_id")).limit(max_examples)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row that sorts last per ``doc_id``, so duplicate ids cannot push a sample over its size limit."""
    return docs.groupBy("doc_id").agg(F.max(struct("*")).alias("row")).select("row.*")


def join_decisions(
    docs: DataFrame, decisions: DataFrame, key: Mapping[str, Column], how: str
) -> DataFrame:
    """Pack each row of ``docs`` into a ``document`` struct and join it to ``decisions`` on ``key``.

    ``decisions`` should be materialized and hold only a few numbers per key. If it is small enough, it is
    broadcast to avoid shuffling the texts. Otherwise a shuffle hash join shuffles them once, without sorting.
    """
    packed = docs.select(
        struct("*").alias("document"),
        *(value.alias(name) for name, value in key.items()),
    )
    strategy = (
        "broadcast" if decisions.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    return lookup_join(packed, decisions.hint(strategy), list(key), how, null_safe=True)

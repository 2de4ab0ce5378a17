"""Run reports in parallel and resume partially failed batches."""

import logging
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from cratebook import files
from cratebook.files import Files
from cratebook.marts.reports import MARTS, MAX_FILES, Mart
from cratebook.operators.unions import union_all
from cratebook.parallel import try_run_parallel
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sources.raw import RawLayer
from cratebook.workspace import resolve_output_dir, generate_unique_name

logger = logging.getLogger(__name__)


class ChainStatus(StrEnum):
    PUBLISHED = "published"
    FAILED = "failed"
    SKIPPED = "skipped"


class BatchFailedError(RuntimeError):
    """Raised after all chains in a batch have finished, if any of them failed."""

    def __init__(self, batch_id: str, outcomes: dict[str, ChainStatus]):
        failed_marts = ", ".join(
            name for name, status in outcomes.items() if status is ChainStatus.FAILED
        )
        super().__init__(
            f"batch {batch_id} failed for {failed_marts}; run it again under the same id to finish it"
        )
        self.batch_id = batch_id
        self.outcomes = outcomes


class BatchLedger:
    """Persists the status of each chain in a batch as a marker file that later processes can read."""

    def __init__(self, spark: SparkSession, out_dir: str, batch_id: str):
        self._folder = files.join(out_dir, "_batches", batch_id)
        self._files = Files(spark, self._folder)

    def is_published(self, mart: Mart) -> bool:
        return self._files.exists(self._entry(mart, ChainStatus.PUBLISHED))

    def record(self, mart: Mart, status: ChainStatus, detail: str = "") -> None:
        self._files.write_text(self._entry(mart, status), detail)

    def _entry(self, mart: Mart, status: ChainStatus) -> str:
        return files.join(self._folder, f"{mart.name}.{status}")


def run_batch(
    raw: RawLayer,
    out_dir: str,
    marts: Sequence[Mart] = MARTS,
    *,
    batch_id: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int | None = MAX_FILES,
) -> dict[str, ChainStatus]:
    """Run one independent chain (write the report, then publish the table) per mart, in parallel.

    A failed chain does not stop the others, and its previous table stays available. Chains that were already
    published under ``batch_id`` are skipped.
    """
    batch_id = batch_id or generate_unique_name()
    ledger = BatchLedger(raw.spark, out_dir, batch_id)

    def run_chain(mart: Mart) -> ChainStatus:
        if ledger.is_published(mart):
            # A session-scoped catalog is lost when the publishing process exits, so re-register the table if needed.
            if not ExternalTable(raw.spark, schema, mart.name).exists():
                mart.declare(raw.spark, out_dir, schema)
            return ChainStatus.SKIPPED
        try:
            mart.publish(raw, out_dir, schema, max_files)
        except Exception as error:
            logger.error("the %s report failed: %s", mart.name, error)
            ledger.record(mart, ChainStatus.FAILED, str(error))
            raise
        ledger.record(mart, ChainStatus.PUBLISHED)
        return ChainStatus.PUBLISHED

    futures = dict(
        zip(
            (mart.name for mart in marts),
            try_run_parallel(raw.spark, run_chain, marts),
            strict=True,
        )
    )
    outcomes = {
        name: ChainStatus.FAILED if future.exception() else future.result()
        for name, future in futures.items()
    }
    if errors := [
        future.exception() for future in futures.values() if future.exception()
    ]:
        raise BatchFailedError(batch_id, outcomes) from errors[0]
    return outcomes


def describe_marts(
    spark: SparkSession, schema: str = MART_SCHEMA, marts: Sequence[Mart] = MARTS
) -> DataFrame:
    """Return each published table's column names, row count and the sum of its count column."""

    def describe_mart(mart: Mart) -> DataFrame:
        df = ExternalTable(spark, schema, mart.name).read()
        return df.agg(
            lit(mart.name).alias("mart"),
            lit(",".join(df.columns).lower()).alias("column_names"),
            count("*").alias("row_count"),
            coalesce(F.sum(mart.count_column), lit(0)).alias("count_total"),
        )

    return union_all(map(describe_mart, marts))


def report_batch(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    max_files: int = MAX_FILES,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish all five marts and return their summary. Pass a failed batch's ``batch_id`` to resume it."""
    raw = RawLayer(spark, raw_dir)
    run_batch(
        raw,
        resolve_output_dir(spark, out_dir),
        batch_id=batch_id,
        schema=schema,
        max_files=max_files,
    )
    return describe_marts(spark, schema)

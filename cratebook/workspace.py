"""Scratch space on the cluster's shared storage, where results survive executor loss."""

import tempfile
import uuid
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cratebook import files
from cratebook.files import Files
from cratebook.parallel import run_parallel

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch directories created by this process that have not been cleaned up yet.
_scratch_tables: list[str] = []


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_dir()


@cache
def _get_local_dir() -> str:
    return tempfile.mkdtemp(prefix="cratebook-")


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new run directory on shared storage."""
    return out_dir or files.join(
        get_shared_dir(spark), "cratebook", "runs", generate_unique_name()
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and read it back.

    This truncates lineage in loops and avoids recomputing DataFrames with multiple consumers.
    Spark also gets accurate size statistics, so it broadcasts the result only if it is small.
    """
    return _write_and_read_back(rows, _new_scratch_folder(rows.sparkSession))


class ScratchSeries:
    """DataFrames with the same schema, materialized one per iteration and read back in a single scan."""

    def __init__(self, spark: SparkSession):
        self._folder = _new_scratch_folder(spark)
        self._last: DataFrame | None = None

    def add(self, rows: DataFrame) -> DataFrame:
        self._last = _write_and_read_back(
            rows, files.join(self._folder, generate_unique_name())
        )
        return self._last

    def read(self) -> DataFrame:
        return self._last.sparkSession.read.schema(self._last.schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _new_scratch_folder(spark: SparkSession) -> str:
    _scratch_tables.append(
        path := files.join(
            get_shared_dir(spark), "cratebook", "scratch", generate_unique_name()
        )
    )
    return path


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames in parallel."""
    return run_parallel(dfs[0].sparkSession, materialize, dfs)


def cleanup_scratch_tables(spark: SparkSession) -> None:
    """Delete the scratch tables created by this process.

    A job's result may still read from them, so call this only once all results are stored or consumed.
    """
    while _scratch_tables:
        path = _scratch_tables.pop()
        Files(spark, path).remove(path)

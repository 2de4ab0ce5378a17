"""Smoke test that a Spark session can read from and write to the data lake."""

from pyspark.sql import DataFrame, SparkSession

from cratebook import files
from cratebook.sinks.folders import replace_folder
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import REGION
from cratebook.workspace import resolve_output_dir

PREVIEW_ROWS = 20


def sample_copy(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    target: str | None = None,
    rows: int = 100,
) -> DataFrame:
    """Copy up to ``rows`` rows of a Parquet table, print a preview of the copy and return it.

    ``source`` defaults to the region table and ``target`` to ``sample_copy`` in the output directory.
    """
    source = source or RawLayer(spark, raw_dir).path(REGION)
    target = target or files.join(resolve_output_dir(spark, out_dir), "sample_copy")
    sample = replace_folder(spark.read.parquet(source).limit(rows), target)
    sample.show(PREVIEW_ROWS)
    return sample

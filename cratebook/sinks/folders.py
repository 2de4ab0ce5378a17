"""Full and per-partition overwrites of Parquet folders.

New data is fully written under ``_staged`` before it replaces the old data, so a failed job does not
affect readers. Nothing is deleted: the old data is backed up under ``_replaced``.
Renames are copies on object stores, so tables as large as the raw line items use :mod:`.versions` instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cratebook import files
from cratebook.files import Files
from cratebook.parallel import run_parallel
from cratebook.workspace import generate_unique_name

# Spark skips folders whose name starts with an underscore when listing a table's files.
STAGING_DIR = "_staged"
BACKUP_DIR = "_replaced"
COMMIT_MARKER = "_SUCCESS"
UNCOMMITTED_DIR = "_temporary"


def write_new(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
    widen: Callable[[DataFrame], DataFrame] | None = None,
    *,
    rows_per_file: int | None = None,
    clustered: bool = False,
) -> None:
    """Write ``df`` to a folder that does not exist yet, adding a commit marker on completion.

    With ``partition_by``, files are evenly sized despite skew and sorted ascending by ``sort_by``. Set ``clustered``
    to skip the shuffle when the input is already balanced across tasks that each hold few partition values.
    ``widen`` is a projection applied last, so that the columns it adds are neither shuffled nor sorted.
    """
    writer = _build_writer(df, partition_by, sort_by, clustered, widen)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(folder)


def append_rows(
    df: DataFrame, folder: str, partition_by: str, sort_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to the partitions of ``folder``, using the same file layout as :func:`write_new`."""
    _build_writer(df, partition_by, sort_by).mode("append").parquet(folder)


def replace_folder(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
    rows_per_file: int | None = None,
    clustered: bool = False,
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and read back the written rows."""
    spark = df.sparkSession
    parent, name = files.split(folder)
    version = generate_unique_name()
    staging_path = files.join(parent, STAGING_DIR, name, version)
    write_new(
        df,
        staging_path,
        partition_by,
        sort_by,
        rows_per_file=rows_per_file,
        clustered=clustered,
    )
    _promote_staged(
        Files(spark, folder),
        staging_path,
        folder,
        keep_at=files.join(parent, BACKUP_DIR, name, version),
    )
    written_df = spark.read.schema(df.schema).parquet(folder)
    return written_df.select(*df.columns) if partition_by else written_df


def move_to_backup(spark: SparkSession, folder: str) -> None:
    """Move ``folder`` under ``_replaced`` so that its path can be reused."""
    parent, name = files.split(folder)
    Files(spark, folder).move(
        folder, files.join(parent, BACKUP_DIR, name, generate_unique_name())
    )


def replace_folders(
    spark: SparkSession, out_dir: str, **tables: DataFrame
) -> list[DataFrame]:
    """Run :func:`replace_folder` in parallel for each named folder under ``out_dir``."""
    return run_parallel(
        spark,
        lambda name: replace_folder(tables[name], files.join(out_dir, name)),
        tables,
    )


def replace_partitions(
    df: DataFrame,
    folder: str,
    partition_by: str,
    sort_by: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Overwrite the partitions of ``folder`` present in ``df``, leaving all other partitions untouched."""
    write_new(
        df,
        files.join(folder, STAGING_DIR, generate_unique_name()),
        partition_by,
        sort_by,
        clustered=clustered,
    )
    commit_staged_partitions(df.sparkSession, folder)


def commit_staged_partitions(spark: SparkSession, folder: str) -> None:
    """Move fully staged partitions into place, including any left by an interrupted run."""
    fs = Files(spark, folder)
    for version in fs.names(files.join(folder, STAGING_DIR)):
        staging_path = files.join(folder, STAGING_DIR, version)
        names = fs.names(staging_path)
        if COMMIT_MARKER not in names:
            continue
        for partition in (name for name in names if "=" in name):
            backup_path = files.join(folder, BACKUP_DIR, version, partition)
            _promote_staged(
                fs,
                files.join(staging_path, partition),
                files.join(folder, partition),
                backup_path,
            )


def _build_writer(
    df: DataFrame,
    partition_by: str | None,
    sort_by: Sequence[str],
    clustered: bool = False,
    widen: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrameWriter:
    widen = widen or (lambda x: x)
    if not partition_by:
        return widen(df).write
    if not clustered:
        df = df.hint("rebalance", partition_by)
    return widen(df.sortWithinPartitions(partition_by, *sort_by)).write.partitionBy(
        partition_by
    )


def _promote_staged(fs: Files, staging_path: str, folder: str, keep_at: str) -> None:
    target_exists = fs.exists(folder)
    if target_exists:
        fs.move(folder, keep_at)
    try:
        fs.move(staging_path, folder)
    except Exception:
        if target_exists:
            fs.move(keep_at, folder)
        raise

"""Maintenance of published marts: registering them in a new catalog and managing versions."""

import logging
from collections.abc import Mapping
from enum import StrEnum

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import DataType, StructType

from cratebook import files
from cratebook.files import Files
from cratebook.functions.money import money_sum_or_zero
from cratebook.marts.batch import describe_marts
from cratebook.marts.reports import LINEITEMS_MART, MARTS, Mart
from cratebook.operators.unions import union_all
from cratebook.parallel import run_parallel
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sinks.folders import UNCOMMITTED_DIR
from cratebook.sinks.versions import KEEP_VERSIONS, VersionedTable, get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

VERSIONED_LINEITEMS = "lineitems_versioned"


class InspectionResult(StrEnum):
    DECLARED = "declared"
    MISSING = "missing"
    MISMATCH = "mismatch"


class MaintenanceAction(StrEnum):
    PUBLISH = "publish"
    STAGE = "stage"
    FINISH = "finish"
    ROLL_BACK = "roll_back"
    EXPIRE = "expire"


def declare_marts(
    spark: SparkSession, out_dir: str, schema: str = MART_SCHEMA
) -> DataFrame:
    """Register the five mart tables from the report folders in ``out_dir``, and return a summary of each.

    Does not read raw tables or modify report files. A folder that is absent or uncommitted (``missing``), or
    has the wrong schema (``mismatch``), is skipped with a warning and does not block the other marts.
    """

    def register_mart(mart: Mart) -> DataFrame:
        outcome = _inspect_mart(spark, mart, mart.folder(out_dir))
        if outcome is InspectionResult.DECLARED:
            mart.declare(spark, out_dir, schema)
            return describe_marts(spark, schema, [mart]).withColumn(
                "outcome", lit(outcome.value)
            )
        logger.warning("%s gets no table: %s", mart.folder(out_dir), outcome)
        return spark.range(1).select(
            lit(mart.name).alias("mart"), lit(outcome.value).alias("outcome")
        )

    summary_ddl = "mart string, outcome string, column_names string, row_count bigint, count_total bigint"
    return union_all(run_parallel(spark, register_mart, MARTS)).to(
        StructType.fromDDL(summary_ddl)
    )


def _inspect_mart(spark: SparkSession, mart: Mart, folder: str) -> InspectionResult:
    fs = Files(spark, folder)
    if not fs.exists(folder) or fs.exists(files.join(folder, UNCOMMITTED_DIR)):
        return InspectionResult.MISSING
    try:
        actual_schema = spark.read.option("mergeSchema", True).parquet(folder).schema
    except (AnalysisException, Py4JJavaError):
        return (
            InspectionResult.MISMATCH
        )  # No files, incompatible schemas, or non-Parquet files
    return (
        InspectionResult.DECLARED
        if _get_column_types(actual_schema) == _get_column_types(mart.row_type)
        else InspectionResult.MISMATCH
    )


def _get_column_types(schema: StructType) -> Mapping[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def lineitems_report_versions(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    action: MaintenanceAction = MaintenanceAction.PUBLISH,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Manage versions of the line items report in ``lineitems_versioned``, and summarize the served version.

    ``action`` can ``publish`` a version, ``stage`` one without serving it, ``finish`` an interrupted
    publish, ``roll_back``, or ``expire`` all but the newest ``keep_versions`` and the served version.
    """
    versioned_table = get_versioned_table(
        spark, resolve_output_dir(spark, out_dir), schema, VERSIONED_LINEITEMS
    )
    return run_version_action(
        versioned_table,
        MaintenanceAction(action),
        RawLayer(spark, raw_dir),
        schema,
        keep_versions,
    )


def run_version_action(
    versioned_table: VersionedTable,
    action: MaintenanceAction,
    raw: RawLayer,
    schema: str,
    keep_versions: int,
) -> DataFrame:
    """Run ``action`` and return a one-row summary of the table as readers see it afterwards."""
    match action:
        case MaintenanceAction.PUBLISH | MaintenanceAction.STAGE:
            write = (
                versioned_table.publish
                if action is MaintenanceAction.PUBLISH
                else versioned_table.stage
            )
            write(
                LINEITEMS_MART.in_file_order(LINEITEMS_MART.report(raw), max_files=None)
            )
        case MaintenanceAction.FINISH:
            versioned_table.finish()
        case MaintenanceAction.ROLL_BACK:
            versioned_table.roll_back()
        case MaintenanceAction.EXPIRE:
            versioned_table.expire(keep_versions)
    table = ExternalTable(raw.spark, schema, VERSIONED_LINEITEMS)
    served_df = (
        table.read()
        if versioned_table.served() and table.exists()
        else raw.spark.range(0).to(LINEITEMS_MART.row_type)
    )
    return served_df.agg(
        lit(versioned_table.served()).cast("int").alias("served_version"),
        lit(",".join(map(str, versioned_table.readable()))).alias("readable_versions"),
        count("*").alias("row_count"),
        coalesce(F.sum("count"), lit(0)).alias("count_total"),
        money_sum_or_zero("sum_extendprice").alias("amount_total"),
    )

"""Compact raw line items to the latest record per key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, struct

from cratebook.functions.dates import month_key
from cratebook.sinks.catalog import MART_SCHEMA
from cratebook.sinks.versions import KEEP_VERSIONS, get_versioned_table
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM
from cratebook.workspace import resolve_output_dir

OUTPUT_VALUE_COLUMNS = (
    "l_partkey",
    "l_suppkey",
    "l_quantity",
    "l_extendedprice",
    "l_returnflag",
)
OUTPUT_TIME_COLUMNS = ("l_shipdate", "l_receiptdate", "l_loaded_at", "ship_month")


def compact_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate line items by latest load time, adding ``ship_month`` and a ``source_rows`` count.

    All values come from the same source row. Rows with a null order key are dropped.
    """
    value_columns = [name for name in lines.columns if name not in LINEITEM.key]
    return (
        lines.filter("l_orderkey IS NOT NULL")
        .groupBy(*LINEITEM.key)
        .agg(
            max_by(struct(*value_columns), LINEITEM.loaded_at).alias("line"),
            count("*").alias("source_rows"),
        )
        .select(*LINEITEM.key, "line.*", "source_rows")
        .withColumn("ship_month", month_key("l_shipdate"))
    )


def lineitems_compaction(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    keep_versions: int = KEEP_VERSIONS,
) -> DataFrame:
    """Write deduplicated line items to ``lineitems_current``, partitioned by ship month, and return its main columns.

    Rows with a null order key are written to the ``lineitems_keyless`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    lines = RawLayer(spark, raw_dir).read(LINEITEM)
    null_key_table = get_versioned_table(spark, out_dir, schema, "lineitems_keyless")
    current_table = get_versioned_table(
        spark, out_dir, schema, "lineitems_current", partition_by="ship_month"
    )
    null_key_table.publish(lines.filter("l_orderkey IS NULL"), keep=keep_versions)
    published = current_table.publish(compact_lines(lines), LINEITEM.key, keep_versions)
    return published.select(
        *LINEITEM.key, *OUTPUT_VALUE_COLUMNS, *OUTPUT_TIME_COLUMNS, "source_rows"
    )

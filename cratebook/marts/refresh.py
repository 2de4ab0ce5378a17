"""Refresh existing marts incrementally after new data is loaded, without a full rebuild.

Affected aggregates are recomputed from the raw rows rather than added to stored totals, so a refresh
is idempotent: rerunning or restarting it never double-counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, lit, some, when

from cratebook import files
from cratebook.files import Files
from cratebook.functions.dates import timestamp_ntz_literal, month_start
from cratebook.marts.reports import LINEITEMS_MART, ORDERS_MART
from cratebook.operators.bloom import bloom_filter_rows
from cratebook.operators.joins import lookup_join
from cratebook.plans.lineitems import lineitem_aggregates
from cratebook.plans.orders import summarise_orders
from cratebook.sinks.buckets import BUCKET_COLUMN, BucketedTable, key_bucket
from cratebook.sinks.catalog import MART_SCHEMA, ExternalTable
from cratebook.sinks.folders import replace_folder, replace_partitions
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM
from cratebook.workspace import materialize, resolve_output_dir

DELIVERY_START = "2025-01-01"


def orders_report_incremental(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    since: str = DELIVERY_START,
) -> DataFrame:
    """Refresh ``orders_by_month``, overwriting only the month partitions with orders loaded at or after ``since``.

    If the mart does not exist, it is first built from the earlier orders. Rows in overwritten partitions
    are flagged as ``refreshed``.
    """
    raw = RawLayer(spark, raw_dir)
    folder = files.join(resolve_output_dir(spark, out_dir), "orders_by_month")
    orders, customers, nations = raw.read_all(ORDERS_MART.inputs).values()
    is_new = col("o_loaded_at") >= timestamp_ntz_literal(since)

    def build_report(predicate: Column, refreshed: bool) -> DataFrame:
        df = summarise_orders(orders.filter(predicate), customers, nations).to(
            ORDERS_MART.row_type
        )
        return df.withColumn("refreshed", lit(refreshed))

    table = ExternalTable(spark, schema, "orders_by_month")
    if not Files(spark, folder).exists(folder):
        initial_df = replace_folder(
            build_report(~is_new, refreshed=False),
            folder,
            "O_MONTH",
            ORDERS_MART.sort_by,
        )
        table.recreate(folder, initial_df.schema, partition_by="O_MONTH")
    refreshed_df = build_report(
        _delivery_months_filter(orders.filter(is_new)), refreshed=True
    )
    replace_partitions(refreshed_df, folder, "O_MONTH", ORDERS_MART.sort_by)
    table.recreate(folder, refreshed_df.schema, partition_by="O_MONTH")
    return table.read().select(*refreshed_df.columns)


def _delivery_months_filter(new_orders: DataFrame) -> Column:
    """Build a filter for orders in the same months as ``new_orders``, with a date bound for predicate pushdown."""
    order_date = col("o_orderdate")
    months = {
        row[0]
        for row in new_orders.select(month_start(order_date)).distinct().collect()
    }  # one value per month
    known_months = sorted(months - {None})
    predicate = (
        (order_date >= known_months[0]) & month_start(order_date).isin(known_months)
        if known_months
        else lit(False)
    )
    return predicate | order_date.isNull() if None in months else predicate


def lineitems_report_upsert(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    schema: str = MART_SCHEMA,
    since: str = DELIVERY_START,
) -> DataFrame:
    """Upsert the table ``lineitems_by_order``, recomputing only orders with lines loaded from ``since`` on.

    A mart that does not exist yet is first built from the earlier lines. ``origin`` tells whether an
    order's row was ``kept`` from that build, or ``updated`` or ``inserted`` by a delivery.
    """
    raw = RawLayer(spark, raw_dir)
    folder = files.join(resolve_output_dir(spark, out_dir), "lineitems_by_order")
    mart = BucketedTable(
        spark, folder, f"{LINEITEMS_MART.columns}, origin string", key="L_ORDERKEY"
    )
    table = ExternalTable(spark, schema, "lineitems_by_order")
    if not mart.exists():
        mart.create(
            LINEITEMS_MART.report(raw.as_of(since)).withColumn("origin", lit("kept"))
        )
        table.recreate(folder, mart.schema, partition_by=BUCKET_COLUMN)
    mart.merge(
        materialize(summarise_changed_orders(raw.read(LINEITEM), since)), _upsert_orders
    )
    table.recreate(folder, mart.schema, partition_by=BUCKET_COLUMN)
    return table.read().drop(BUCKET_COLUMN)


def summarise_changed_orders(lines: DataFrame, since: str) -> DataFrame:
    """Return the report rows for orders with line items loaded at or after ``since``.

    Their key range is pushed down to the scan, and a Bloom filter drops most other line items before
    aggregation. The few false positives are filtered out afterwards.
    """
    is_new = col("l_loaded_at") >= timestamp_ntz_literal(since)
    order_key = col("l_orderkey")
    new_lines = lines.filter(is_new)
    in_range = lines.filter(
        order_key.between(*new_lines.agg(F.min(order_key), F.max(order_key)).first())
        | order_key.isNull()
    )
    origin = when(every(is_new), "inserted").when(some(is_new), "updated")
    return (
        bloom_filter_rows(in_range, new_lines, "l_orderkey", key_bucket("l_orderkey"))
        .groupBy(order_key.alias("L_ORDERKEY"))
        .agg(*lineitem_aggregates(), origin.alias("origin"))
        .filter("origin IS NOT NULL")
    )


def _upsert_orders(stored: DataFrame, touched: DataFrame) -> DataFrame:
    return lookup_join(
        stored, touched.select("L_ORDERKEY"), "L_ORDERKEY", "left_anti", null_safe=True
    ).unionByName(touched)

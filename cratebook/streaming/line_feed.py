"""Streaming jobs for order line items."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    every,
    first,
    isnotnull,
    struct,
    to_date,
    window,
)

from cratebook import files
from cratebook.files import Files
from cratebook.functions.codes import is_returned
from cratebook.functions.dates import delivery_days, month_key
from cratebook.functions.money import money_sum
from cratebook.operators.unions import union_all
from cratebook.operators.versions import get_latest_records
from cratebook.sinks.buckets import key_bucket
from cratebook.sinks.folders import append_rows
from cratebook.sources.tables import LINEITEM
from cratebook.streaming.history import append_and_load_history, get_value_range
from cratebook.streaming.job import StreamJob

DEDUP_KEY = [*LINEITEM.key, LINEITEM.loaded_at]
PROGRESS_INPUT_COLUMNS = (
    "l_shipdate",
    "l_receiptdate",
    "l_returnflag",
    "l_extendedprice",
)


class RawLineItemStore:
    """Deduplicated raw line items stored at ``path``, partitioned by ``load_month``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._files = Files(spark, path)
        self._files.make_folder(path)

    def read(self) -> DataFrame:
        return self._spark.read.schema(f"{LINEITEM.schema}, load_month string").parquet(
            self._folder
        )

    def append_new(self, lineitems: DataFrame) -> None:
        """Append only line items that are not yet stored, making redelivery and replay idempotent.

        Duplicates share a load time, so only the batch's load time range is scanned and no state is kept.
        A single aggregation deduplicates both within ``lineitems`` and against the stored rows.
        """
        min_loaded_at, max_loaded_at = get_value_range(lineitems, LINEITEM.loaded_at)
        if min_loaded_at is None:
            return
        payload = struct(*(name for name in lineitems.columns if name not in DEDUP_KEY))
        new_df = (
            union_all(
                [
                    lineitems.select(*DEDUP_KEY, payload.alias("line")),
                    *self._stored_between(min_loaded_at, max_loaded_at),
                ]
            )
            .groupBy(*DEDUP_KEY)
            .agg(first("line").alias("line"), every(isnotnull("line")).alias("is_new"))
            .filter("is_new")
            .select(*DEDUP_KEY, "line.*")
            .select(
                *lineitems.columns, month_key(LINEITEM.loaded_at).alias("load_month")
            )
        )
        append_rows(new_df, self._folder, "load_month", [LINEITEM.loaded_at])

    def _stored_between(self, start: str, end: str) -> Iterator[DataFrame]:
        """Yield the stored deduplication keys in a load time range, if any.

        Partitions for other months are pruned without listing their files.
        """
        min_partition, max_partition = (
            f"load_month={timestamp[:7]}" for timestamp in (start, end)
        )
        partitions = [
            name
            for name in self._files.names(self._folder)
            if min_partition <= name <= max_partition
        ]
        if partitions:
            stored_df = self._spark.read.schema(LINEITEM.schema).parquet(
                *(files.join(self._folder, p) for p in partitions)
            )
            yield stored_df.filter(col(LINEITEM.loaded_at).between(start, end)).select(
                *DEDUP_KEY
            )


def stream_lineitems_ingest(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest line items into the lake exactly once, dropping redelivered duplicates.

    Versions with a different load time and rows with a null order key are retained. Returns the main
    columns of the stored line items.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_lineitems_ingest")
    store = RawLineItemStore(spark, job.path("lineitems"))
    job.run(
        job.arrivals(LINEITEM), lambda batch_id, lineitems: store.append_new(lineitems)
    )
    output_columns = (
        "l_partkey",
        "l_suppkey",
        "l_extendedprice",
        "l_returnflag",
        "l_receiptdate",
        "load_month",
    )
    return store.read().select(*DEDUP_KEY, *output_columns)


def compute_order_progress(versions: DataFrame) -> DataFrame:
    """Compute totals and delivery progress per order from the latest version of each line item."""
    value_columns = ["l_shipdate", "l_receiptdate", "l_extendedprice", "returned"]
    return (
        get_latest_records(
            versions.withColumn("returned", is_returned()),
            LINEITEM.key,
            LINEITEM.loaded_at,
            value_columns,
        )
        .groupBy("l_orderkey")
        .agg(
            count("*").alias("line_count"),
            count("l_shipdate").alias("shipped_lines"),
            count("l_receiptdate").alias("received_lines"),
            count_if("returned").alias("returned_lines"),
            money_sum("l_extendedprice").alias("sum_extendprice"),
            avg(delivery_days()).alias("delivery_days"),
        )
    )


def stream_order_line_progress(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each order's totals and delivery progress, handling late, duplicate and corrected line items.

    A line item's latest version by load time supersedes earlier ones. Only the orders in a batch are
    recomputed.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_order_line_progress")
    history = job.buckets(
        "versions",
        """l_orderkey bigint, l_linenumber int, l_loaded_at timestamp_ntz, l_shipdate date, l_receiptdate date,
        l_returnflag string, l_extendedprice double""",
        key_bucket("l_orderkey"),
    )
    orders = job.buckets(
        "progress",
        """l_orderkey bigint, line_count bigint, shipped_lines bigint, received_lines bigint, returned_lines bigint,
        sum_extendprice double, delivery_days double""",
        history.bucket,
    )

    def process_batch(batch_id: int, versions: DataFrame) -> None:
        history_df, keys, buckets = append_and_load_history(
            history, batch_id, versions, "l_orderkey"
        )
        orders.upsert(batch_id, compute_order_progress(history_df), keys, buckets)

    job.run(
        job.arrivals(LINEITEM, *DEDUP_KEY, *PROGRESS_INPUT_COLUMNS).filter(
            "l_orderkey IS NOT NULL"
        ),
        process_batch,
    )
    return orders.read()


def stream_shipping_windows(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate shipped volume per ship mode over a seven-day window that slides daily, without deduplication.

    The state holds one entry per day and mode, so it stays small without a watermark.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_shipping_windows")
    windows = job.table(
        "windows",
        """window_start date, l_shipmode string, row_count bigint, quantity double, gross_value double,
        returned_rows bigint""",
        key=["window_start", "l_shipmode"],
    )
    volumes = (
        job.arrivals(
            LINEITEM,
            "l_shipdate",
            "l_shipmode",
            "l_quantity",
            "l_extendedprice",
            "l_returnflag",
        )
        .groupBy(
            window(col("l_shipdate").cast("timestamp_ntz"), "7 days", "1 day"),
            "l_shipmode",
        )
        .agg(
            count("*").alias("row_count"),
            money_sum("l_quantity").alias("quantity"),
            money_sum("l_extendedprice").alias("gross_value"),
            count_if(is_returned()).alias("returned_rows"),
        )
    )
    job.run(
        volumes.withColumn("window_start", to_date("window.start")).drop("window"),
        windows.upsert,
        "update",
    )
    return windows.read()

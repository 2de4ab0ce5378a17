"""Streaming jobs for customer exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cratebook.functions.money import money_sum
from cratebook.operators.versions import get_latest_records
from cratebook.sinks.buckets import key_bucket
from cratebook.sources.dimensions import with_geography
from cratebook.sources.tables import CUSTOMER, NATION, REGION
from cratebook.streaming.job import StreamJob

TRACKED_COLUMNS = (CUSTOMER.loaded_at, "c_nationkey", "c_mktsegment", "c_acctbal")
BALANCE_AGGREGATES = (
    ("sum_acctbal", money_sum),
    ("min_acctbal", F.min),
    ("max_acctbal", F.max),
)
METRIC_COLUMNS = (
    "customers bigint, sum_acctbal double, min_acctbal double, max_acctbal double"
)


def stream_customer_balances(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain customer counts and balances by region, nation and segment as customers are re-exported.

    A customer that changes group can invalidate the old group's minimum or maximum balance. Each customer's
    latest record is therefore bucketed by key, and a batch re-aggregates only the affected buckets.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_customer_balances")
    nations = job.raw.read(NATION)
    regions = job.raw.read(REGION)
    customers = job.buckets(
        "customers",
        "c_custkey bigint, c_loaded_at timestamp_ntz, c_nationkey bigint, c_mktsegment string, c_acctbal double",
        key_bucket("c_custkey"),
    )
    subtotals = job.log(
        "subtotals",
        f"bucket int, c_nationkey bigint, c_mktsegment string, {METRIC_COLUMNS}",
    )
    summary = job.log(
        "summary",
        f"r_name string, n_name string, c_mktsegment string, {METRIC_COLUMNS}",
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        affected_buckets = customers.buckets_of(batch_df)
        versions = customers.read(affected_buckets, before=batch_id).unionByName(
            batch_df
        )
        customers.replace(
            batch_id,
            get_latest_records(
                versions, CUSTOMER.key, CUSTOMER.loaded_at, TRACKED_COLUMNS
            ),
        )

        grouped = customers.read(affected_buckets).groupBy(
            customers.bucket.alias("bucket"), "c_nationkey", "c_mktsegment"
        )
        updated_df = grouped.agg(
            count("*").alias("customers"),
            *(agg_fn("c_acctbal").alias(name) for name, agg_fn in BALANCE_AGGREGATES),
        )
        unchanged_df = subtotals.read(before=batch_id).filter(
            ~col("bucket").isin(affected_buckets)
        )
        subtotals.replace(batch_id, unchanged_df.unionByName(updated_df))

        enriched_df = with_geography(subtotals.read(), "c_nationkey", nations, regions)
        metrics = (
            F.sum("customers").alias("customers"),
            *(agg_fn(name).alias(name) for name, agg_fn in BALANCE_AGGREGATES),
        )
        summary.replace(
            batch_id,
            enriched_df.groupBy("r_name", "n_name", "c_mktsegment").agg(*metrics),
        )

    job.run(job.arrivals(CUSTOMER, *CUSTOMER.key, *TRACKED_COLUMNS), process_batch)
    return summary.read()

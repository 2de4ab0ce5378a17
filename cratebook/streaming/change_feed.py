"""Streaming jobs for the order CDC feed, which contains duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    max_by,
    struct,
    when,
)

from cratebook.functions.dates import hour_start, period_index
from cratebook.operators.ordered import previous_non_null, sliced_window
from cratebook.operators.unions import union_all
from cratebook.sinks.buckets import key_bucket
from cratebook.sources.tables import ORDER_CHANGES
from cratebook.streaming.history import append_and_load_history
from cratebook.streaming.job import StreamJob

IS_LATE = "ch_loaded_at > ch_changed_at + INTERVAL 24 HOURS"
OPERATION_COUNTS = {"inserts": "I", "updates": "U", "deletes": "D"}


def compute_order_states(changes: DataFrame) -> DataFrame:
    """Compute each order's latest state and status transition count from deduplicated changes.

    Deletes are ignored when counting transitions.
    """
    is_delete = col("ch_op") == "D"
    status = when(~is_delete, struct("ch_orderstatus"))
    with_previous = sliced_window(
        changes, ["ch_orderkey"], ["ch_seq"], status_before=previous_non_null(status)
    )
    return with_previous.groupBy("ch_orderkey").agg(
        count("*").alias("change_count"),
        F.max("ch_seq").alias("last_seq"),
        max_by(is_delete, "ch_seq").alias("deleted"),
        max_by(status["ch_orderstatus"], "ch_seq").alias("last_status"),
        max_by(when(~is_delete, col("ch_totalprice")), "ch_seq").alias(
            "last_totalprice"
        ),
        count_if(status != col("status_before")).alias("status_moves"),
    )


def stream_order_changes(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each order's latest state and status transition count from the CDC feed.

    Changes are ordered only by sequence number, so a late-arriving older change never restores a deleted
    order. It can still add a status transition, so the order's change history is reloaded.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_order_changes")
    history = job.buckets(
        "changes",
        "ch_orderkey bigint, ch_seq bigint, ch_op string, ch_orderstatus string, ch_totalprice double",
        key_bucket("ch_orderkey"),
    )
    orders = job.buckets(
        "orders",
        """ch_orderkey bigint, change_count bigint, last_seq bigint, deleted boolean, last_status string,
        last_totalprice double, status_moves bigint""",
        history.bucket,
    )

    def process_batch(batch_id: int, changes: DataFrame) -> None:
        history_df, keys, buckets = append_and_load_history(
            history, batch_id, changes, "ch_orderkey"
        )
        orders.upsert(
            batch_id,
            compute_order_states(history_df.select(*changes.columns).distinct()),
            keys,
            buckets,
        )

    job.run(
        job.arrivals(
            ORDER_CHANGES,
            "ch_orderkey",
            "ch_seq",
            "ch_op",
            "ch_orderstatus",
            "ch_totalprice",
        ),
        process_batch,
    )
    return orders.read()


def compute_hourly_increments(changes: DataFrame) -> DataFrame:
    """Compute count increments per hour and order from the deduplicated changes flagged ``is_new``.

    An order increments ``orders_touched`` if it has on-time changes in that hour and all of them are new.
    """
    new_on_time = "is_new AND NOT is_late"
    return changes.groupBy("hour_start", "ch_orderkey").agg(
        *(
            expr(f"count_if({new_on_time} AND ch_op = '{code}') AS {name}")
            for name, code in OPERATION_COUNTS.items()
        ),
        expr(
            "coalesce(bigint(every(is_new) FILTER (WHERE NOT is_late)), 0) AS orders_touched"
        ),
        expr("count_if(is_new AND is_late) AS late_changes"),
    )


def stream_hourly_change_counts(
    spark: SparkSession, raw_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count order changes per hour, quarantining those more than 24 hours late in ``late_changes``.

    Each batch is deduplicated only against earlier changes for the same order and hour, and its
    new changes are added to the stored counts.
    """
    job = StreamJob(spark, raw_dir, out_dir, "stream_hourly_change_counts")
    count_columns = [*OPERATION_COUNTS, "orders_touched", "late_changes"]
    history_schema = (
        f"{ORDER_CHANGES.schema}, hour_start timestamp_ntz, is_late boolean"
    )
    history = job.buckets("changes", history_schema, period_index("hour_start", days=7))
    quarantine = job.log("late_changes", ORDER_CHANGES.schema)
    hourly_counts = job.log(
        "hours",
        ", ".join(
            ["hour_start timestamp_ntz", *(f"{name} bigint" for name in count_columns)]
        ),
    )

    def process_batch(batch_id: int, changes: DataFrame) -> None:
        history_df = append_and_load_history(
            history, batch_id, changes, "hour_start", "ch_orderkey"
        ).rows
        deduped_df = history_df.groupBy(*changes.columns).agg(
            every("is_arrival").alias("is_new")
        )
        quarantine.append(batch_id, deduped_df.filter("is_new AND is_late"))
        combined_df = union_all(
            [hourly_counts.read(before=batch_id), compute_hourly_increments(deduped_df)]
        )
        hourly_counts.replace(
            batch_id,
            combined_df.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in count_columns)
            ),
        )

    time_columns = {"hour_start": hour_start("ch_changed_at"), "is_late": expr(IS_LATE)}
    job.run(job.arrivals(ORDER_CHANGES).withColumns(time_columns), process_batch)
    return hourly_counts.read()

"""Test that streaming jobs match their SQL definitions regardless of file arrival order, crashes and restarts."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cratebook.sinks import batches, bucket_log
from cratebook.sinks.batches import BatchLog
from cratebook.sinks.bucket_log import BucketLog
from cratebook.sinks.buckets import MIN_BUCKET_WIDTH
from cratebook.sources.tables import CUSTOMER, LINEITEM, ORDER_CHANGES, ORDERS
from cratebook.streaming.change_feed import IS_LATE, stream_hourly_change_counts
from cratebook.streaming.job import StreamJob
from cratebook.streaming.line_feed import stream_lineitems_ingest
from cratebook.streaming.order_feed import stream_orders_report
from tests.support.compare import assert_matches_sql, assert_rows_equal, query_duckdb
from tests.support.jobs import SQL_DEFINITIONS, run_job
from tests.support.lakes import append_data_file, make_records, write_lake
from tests.support.parallel import submit_selected_tests

STREAMED_TABLES = {
    "stream_orders_report": [ORDERS],
    "stream_order_shipment_match": [ORDERS, LINEITEM],
    "stream_order_bursts": [ORDERS],
    "stream_lineitems_ingest": [LINEITEM],
    "stream_order_line_progress": [LINEITEM],
    "stream_shipping_windows": [LINEITEM],
    "stream_customer_balances": [CUSTOMER],
    "stream_order_changes": [ORDER_CHANGES],
    "stream_hourly_change_counts": [ORDER_CHANGES],
}
NUM_INPUT_SPLITS = 4


def crash_once_after_second_batch(original_run: Callable) -> Callable:
    """Wrap ``StreamJob.run`` to fail once per checkpoint, after batch 1 is written but before Spark commits it."""
    crashed_checkpoints = set()

    def run_with_crash(
        job: StreamJob, stream: DataFrame, store: Callable, *options: str
    ) -> None:
        def store_and_crash(batch_id: int, batch_df: DataFrame) -> None:
            store(batch_id, batch_df)
            if batch_id == 1 and job.path("checkpoint") not in crashed_checkpoints:
                crashed_checkpoints.add(job.path("checkpoint"))
                raise RuntimeError("power cut")

        original_run(job, stream, store_and_crash, *options)

    return run_with_crash


@pytest.fixture(scope="module")
def results(
    request, spark, awkward_tables, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    def assert_crash_recovery(job: str) -> None:
        folder = tmp_path_factory.mktemp(job)
        source_tables = STREAMED_TABLES[job]
        splits = {
            table: [
                awkward_tables[table][offset::NUM_INPUT_SPLITS]
                for offset in range(NUM_INPUT_SPLITS)
            ]
            for table in source_tables
        }
        lake = write_lake(
            folder / "lake",
            awkward_tables | {table: splits[table].pop() for table in source_tables},
        )

        def append_and_run(deliveries: int) -> DataFrame:
            for table in source_tables * deliveries:
                append_data_file(lake, table, splits[table].pop())
            return run_job(job, spark, lake, out_dir=str(folder / "out"))

        append_and_run(deliveries=0)
        with pytest.raises(StreamingQueryException, match="power cut"):
            append_and_run(deliveries=2)
        assert_matches_sql(append_and_run(deliveries=1), SQL_DEFINITIONS[job], lake)
        assert_matches_sql(append_and_run(deliveries=0), SQL_DEFINITIONS[job], lake)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "run", crash_once_after_second_batch(StreamJob.run))
        patch.setattr(batches, "BATCHES_PER_SNAPSHOT", 2)
        patch.setattr(bucket_log, "MAX_PIECES", 2)
        for futures in submit_selected_tests(
            request,
            {test_a_stream_survives_a_crash_and_restarts: assert_crash_recovery},
        ):
            for future in futures.values():
                future.exception()
    return futures


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_a_stream_survives_a_crash_and_restarts(job, results, request):
    results[request.node.name].result()


def test_single_file_export_is_fully_ingested_in_multiple_batches(
    spark, awkward_lake, tmp_path, out_dir
):
    pq.write_table(
        pq.read_table(f"{awkward_lake}/raw_lineitem.parquet"),
        tmp_path / "raw_lineitem.parquet",
    )
    stream_lineitems_ingest(spark, str(tmp_path), out_dir)
    job_dir = Path(out_dir, "stream_lineitems_ingest")
    expected_sql = "SELECT DISTINCT *, strftime(l_loaded_at, '%Y-%m') AS load_month FROM raw_lineitem"

    assert len(list(job_dir.glob("checkpoint/commits/[0-9]*"))) > 1
    assert_matches_sql(
        spark.read.parquet(str(job_dir / "lineitems")), expected_sql, awkward_lake
    )


def test_modified_single_file_export_is_rejected(
    spark, awkward_lake, tmp_path, out_dir
):
    export = pq.read_table(f"{awkward_lake}/raw_lineitem.parquet")
    pq.write_table(export.slice(0, 1), tmp_path / "raw_lineitem.parquet")
    for _ in range(2):
        assert stream_lineitems_ingest(spark, str(tmp_path), out_dir).count() == 1
    pq.write_table(export, tmp_path / "raw_lineitem.parquet")
    with pytest.raises(ValueError, match="has changed"):
        stream_lineitems_ingest(spark, str(tmp_path), out_dir)


def make_feed_row(index: int) -> dict:
    """Build a row for any feed. Keys and dates increase with ``index``, spanning about 40 buckets per 1,000 rows."""
    key = index * MIN_BUCKET_WIDTH // 12
    event_date = date(2018, 1, 1) + timedelta(index * 5 // 2)
    keys = dict.fromkeys(
        ["o_orderkey", "l_orderkey", "ch_orderkey", "ch_seq", "c_custkey"], key
    )
    return keys | {
        "o_custkey": index % 7,
        "o_orderdate": event_date,
        "l_linenumber": 1,
        "l_shipdate": event_date,
        "ch_op": "I",
    }


@pytest.mark.parametrize(
    "job",
    [
        "order_line_progress",
        "order_shipment_match",
        "order_changes",
        "order_bursts",
        "customer_balances",
    ],
)
def test_small_batch_with_late_row_prunes_most_history_files(
    spark, tmp_path, out_dir, monkeypatch, job
):
    source_tables = STREAMED_TABLES[f"stream_{job}"]
    files_read = set()
    original_read = BucketLog.read
    lake = write_lake(
        tmp_path / "lake",
        dict.fromkeys(source_tables, [make_feed_row(index) for index in range(1000)]),
    )
    run_job(f"stream_{job}", spark, lake, out_dir=out_dir)
    initial_files = list(Path(out_dir).rglob("bucket=*/*.parquet"))

    def read_and_track_files(
        log: BucketLog, buckets: list[int] | None = None, before: int | None = None
    ) -> DataFrame:
        df = original_read(log, buckets, before)
        files_read.update(df.inputFiles() if spark.streams.active else [])
        return df

    monkeypatch.setattr(BucketLog, "read", read_and_track_files)
    for table in source_tables:
        append_data_file(lake, table, [make_feed_row(0), make_feed_row(1000)])
    run_job(f"stream_{job}", spark, lake, out_dir=out_dir)
    assert 0 < len(files_read) < len(initial_files) / 8
    assert (
        len(list(Path(out_dir).rglob("bucket=*/*.parquet"))) <= len(initial_files) + 4
    )


def test_batches_enable_adaptive_execution_to_handle_skew(spark, awkward_lake, out_dir):
    job = StreamJob(spark, awkward_lake, out_dir, "probe")
    sessions = []
    job.run(
        job.arrivals(ORDERS),
        lambda batch_id, batch_df: sessions.append(batch_df.sparkSession),
    )
    assert {session.conf.get("spark.sql.adaptive.enabled") for session in sessions} == {
        "true"
    }


def test_each_late_change_is_quarantined_once(spark, awkward_lake, out_dir):
    stream_hourly_change_counts(spark, awkward_lake, out_dir)
    quarantine = BatchLog(
        spark,
        f"{out_dir}/stream_hourly_change_counts/late_changes",
        ORDER_CHANGES.schema,
    )
    assert_rows_equal(
        quarantine.read(),
        query_duckdb(
            awkward_lake, f"SELECT DISTINCT * FROM raw_order_changes WHERE {IS_LATE}"
        ),
    )


def test_live_orders_table_is_refreshed_each_run_and_recreated_in_new_catalog(
    spark, tmp_path, out_dir, schema
):
    lake = write_lake(tmp_path / "lake", {})
    for order_count in (1, 2):
        append_data_file(lake, ORDERS, make_records("o_orderkey", (order_count,)))
        stream_orders_report(spark, lake, out_dir, schema)
        assert_rows_equal(
            spark.table(f"{schema}.orders_live").select("orders_count"),
            [(order_count,)],
        )

    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    stream_orders_report(spark, lake, out_dir, schema)
    assert_rows_equal(
        spark.table(f"{schema}.orders_live").select("orders_count"), [(2,)]
    )

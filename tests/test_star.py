"""The star schema's fact table is complete, and its measures and dates are shuffled only once."""

from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrameWriter

from cratebook.marts.star import MAX_VERSIONS_PER_LINE, warehouse_star_load
from cratebook.sinks.buckets import key_bucket, assign_write_task
from cratebook.sources.tables import LINEITEM, ORDERS
from tests.support.compare import assert_rows_equal
from tests.support.lakes import make_records, write_lake
from tests.support.session import create_non_adaptive_session, find_plan_nodes

EARLY = datetime(2023, 1, 1)
LATE = datetime(2024, 6, 1)


def test_load_shuffles_and_writes_measures_once(
    spark, awkward_lake, out_dir, schema, monkeypatch
):
    shuffles_per_write = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        if "l_extendedprice" in writer._df.columns:
            shuffle_schemas = (
                node.schema().catalogString()
                for node in find_plan_nodes(writer._df, "Exchange")
            )
            shuffles_per_write.append(
                sum("double" in shuffle_schema for shuffle_schema in shuffle_schemas)
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    warehouse_star_load(
        create_non_adaptive_session(spark), awkward_lake, out_dir, schema
    )
    assert shuffles_per_write == [1, 1]


def test_fact_uses_latest_version_including_nulls_regardless_of_version_count(
    spark, tmp_path, out_dir, schema
):
    line_versions = [
        (3, 1, 5, float(i), LATE + timedelta(seconds=i))
        for i in range(MAX_VERSIONS_PER_LINE + 1)
    ]
    tables = {
        LINEITEM: make_records(
            "l_orderkey l_linenumber l_suppkey l_extendedprice l_loaded_at",
            *[
                (1, 1, 5, 2.0, EARLY),
                (2, 1, 5, 3.0, EARLY),
                (2, 1, None, None, LATE),
                *line_versions,
            ],
        ),
        ORDERS: make_records(
            "o_orderkey o_custkey o_orderdate o_loaded_at",
            *[
                (1, 8, date(2022, 1, 1), EARLY),
                (2, 8, date(2022, 1, 2), EARLY),
                (2, None, None, LATE),
            ],
            (
                4,
                7,
                None,
                EARLY,
            ),  # An order without line items does not create a dimension member.
        ),
    }
    warehouse_star_load(spark, write_lake(tmp_path / "lake", tables), out_dir, schema)
    facts_df = spark.table(f"{schema}.fact_lines")
    assert_rows_equal(
        facts_df.select(
            "l_orderkey",
            "customer_key",
            "supplier_key",
            "l_extendedprice",
            "o_orderdate",
        ),
        [
            (1, 1, 1, 2.0, date(2022, 1, 1)),
            (2, 0, 0, None, None),
            (3, 0, 1, float(MAX_VERSIONS_PER_LINE), None),
        ],
    )


def test_load_scans_once_each_for_new_rows_keys_and_measures(
    spark, awkward_lake, out_dir, schema, monkeypatch
):
    scans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        for scan in find_plan_nodes(writer._df, "Scan parquet "):
            scans.append(scan.relation().location().rootPaths().head().getName())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    warehouse_star_load(
        create_non_adaptive_session(spark), awkward_lake, out_dir, schema
    )
    total_scans = Counter(scans)
    assert (total_scans["raw_lineitem.parquet"], total_scans["raw_orders.parquet"]) == (
        2 + 3,
        1 + 2,
    )


def test_load_writes_one_fact_per_line_despite_duplicates_null_keys_and_orphans(
    spark, tmp_path, out_dir, schema
):
    large_key = 2**62
    lines = [
        (-large_key, 1, 5, EARLY),
        (0, 1, None, EARLY),
        (0, 2, 6, LATE),
        (large_key, 1, 5, LATE),
        (None, 1, 9, LATE),
    ]
    orders = [(0, 8, EARLY), (large_key, None, LATE), (7, 3, LATE)]
    tables = {
        LINEITEM: make_records(
            "l_orderkey l_linenumber l_suppkey l_loaded_at", *lines, *lines
        ),
        ORDERS: make_records("o_orderkey o_custkey o_loaded_at", *orders, *orders),
    }
    members_df = warehouse_star_load(
        spark, write_lake(tmp_path / "lake", tables), out_dir, schema
    )
    assert_rows_equal(
        members_df.filter("surrogate_key > 0").select(
            "dimension", "source_key", "first_load", "fact_lines"
        ),
        [("customer", 8, 1, 2), ("supplier", 5, 1, 2), ("supplier", 6, 2, 1)],
    )
    assert_rows_equal(
        spark.table(f"{schema}.fact_lines").select(
            *LINEITEM.key, "customer_key", "supplier_key"
        ),
        [(-large_key, 1, 0, 1), (0, 1, 1, 0), (0, 2, 1, 2), (large_key, 1, 0, 1)],
    )


def test_facts_are_not_recomputed_for_range_partition_sampling(
    spark, tmp_path, out_dir, schema, monkeypatch
):
    partitionings = set()
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        if "l_extendedprice" in writer._df.columns:
            partitionings.update(
                node.outputPartitioning().toString()
                for node in find_plan_nodes(writer._df, "Exchange")
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # The first load has no input rows.
    lake = write_lake(
        tmp_path / "lake",
        {LINEITEM: make_records("l_orderkey l_linenumber l_loaded_at", (1, 1, LATE))},
    )
    warehouse_star_load(create_non_adaptive_session(spark), lake, out_dir, schema)
    assert_rows_equal(
        spark.table(f"{schema}.fact_lines").select(*LINEITEM.key), [(1, 1)]
    )
    assert partitionings and not any(
        name.startswith("rangepartitioning") for name in partitionings
    )


def test_write_tasks_are_balanced_and_span_few_buckets_despite_key_skew(spark):
    lines_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, (id - 10000) * 100) AS key", "id AS line"
    )
    bucket_sizes = dict(lines_df.groupBy(key_bucket("key")).count().collect())
    num_tasks = 10
    assigned_df = lines_df.select(
        key_bucket("key"),
        assign_write_task("key", bucket_sizes, num_tasks, "key", "line").alias("task"),
    )
    rows_per_task = dict(assigned_df.groupBy("task").count().collect())
    assert (
        set(rows_per_task) == set(range(num_tasks))
        and max(rows_per_task.values()) < 3_300
    )
    assert assigned_df.distinct().count() < len(bucket_sizes) + num_tasks

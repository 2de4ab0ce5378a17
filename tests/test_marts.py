"""Tests for the files and tables written by mart jobs, including after failures and reruns."""

import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from cratebook.marts.batch import (
    BatchFailedError,
    ChainStatus,
    describe_marts,
    run_batch,
)
from cratebook.marts.refresh import lineitems_report_upsert, orders_report_incremental
from cratebook.marts.reports import (
    MARTS,
    SUPPLIERS_MART,
    lineitems_report,
    suppliers_report,
)
from cratebook.marts.restatement import orders_mart_restatement
from cratebook.marts.star import DIMENSION_MEMBER_COLUMNS, warehouse_star_load
from cratebook.marts.wide import order_lines_wide
from cratebook.sinks.buckets import MIN_BUCKET_WIDTH
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import CUSTOMER, LINEITEM, ORDERS, PARTSUPP
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    query_duckdb,
    collect_rows,
)
from tests.support.jobs import SQL_DEFINITIONS
from tests.support.lakes import append_data_file, make_records, write_lake
from tests.support.session import (
    get_executed_plan,
    create_non_adaptive_session,
    find_plan_nodes,
)
from tests.support.stored import list_data_files, is_ascending

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_publish_creates_typed_external_table_over_few_sorted_files(
    many_partitions, awkward_lake, out_dir, schema, mart
):
    mart.publish(RawLayer(many_partitions, awkward_lake), out_dir, schema)
    files = list_data_files(out_dir, f"{mart.name}_report")

    assert 1 < len(files) <= 4
    assert is_ascending(files, *mart.sort_by)
    assert_matches_sql(
        many_partitions.table(f"{schema}.{mart.name}"),
        SQL_DEFINITIONS[f"{mart.name}_report"],
        awkward_lake,
    )
    many_partitions.sql(f"DROP TABLE {schema}.{mart.name}")
    assert list_data_files(out_dir, f"{mart.name}_report") == files


def test_max_files_zero_disables_file_limit(
    many_partitions, awkward_lake, out_dir, schema
):
    lineitems_report(many_partitions, awkward_lake, out_dir, schema, max_files=0)
    files = list_data_files(out_dir, "lineitems_report")
    assert len(files) > 4
    assert is_ascending(files, "L_ORDERKEY")


def test_initial_publish_aggregates_once_and_sorts_staged_rows(
    spark, awkward_lake, out_dir, schema, monkeypatch
):
    operators_per_write = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        operators_per_write.append(
            [
                name
                for name in ("ObjectHashAggregate", "Sort")
                if list(find_plan_nodes(writer._df, name))
            ]
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    lineitems_report(create_non_adaptive_session(spark), awkward_lake, out_dir, schema)
    assert operators_per_write == [["ObjectHashAggregate"], ["Sort"]]
    assert not list_data_files(out_dir, "_staged")


def test_rerun_overwrites_existing_rows(spark, awkward_lake, out_dir, schema):
    SUPPLIERS_MART.publish(
        RawLayer(spark, awkward_lake).as_of("2024-01-01"), out_dir, schema
    ).collect()
    suppliers_report(spark, awkward_lake, out_dir, schema)
    assert_matches_sql(
        spark.table(f"{schema}.suppliers"),
        SQL_DEFINITIONS["suppliers_report"],
        awkward_lake,
    )


def test_failed_publish_preserves_existing_table(spark, awkward_lake, out_dir, schema):
    def failing_plan(*inputs: DataFrame) -> DataFrame:
        return SUPPLIERS_MART.plan(*inputs).withColumn(
            "max_acctbal", raise_error("lost").cast("double")
        )

    published_rows = collect_rows(
        suppliers_report(spark, awkward_lake, out_dir, schema)
    )
    with pytest.raises(Exception, match="lost"):
        replace(SUPPLIERS_MART, plan=failing_plan).publish(
            RawLayer(spark, awkward_lake), out_dir, schema
        )
    assert_rows_equal(spark.table(f"{schema}.suppliers"), published_rows)


def test_publish_does_not_drop_managed_table_with_same_name(
    spark, awkward_lake, out_dir, schema
):
    spark.sql(f"CREATE SCHEMA {schema}")
    spark.range(1).write.saveAsTable(f"{schema}.suppliers")
    with pytest.raises(ValueError, match="not an external table"):
        suppliers_report(spark, awkward_lake, out_dir, schema)
    assert_rows_equal(spark.table(f"{schema}.suppliers"), [(0,)])


def test_batch_isolates_failures_and_reruns_only_failed_chain(
    spark, awkward_lake, out_dir, schema
):
    raw = RawLayer(spark, awkward_lake)
    other_marts = ["lineitems", "orders", "customers", "suppliers"]
    run_batch(raw.as_of("2024-01-01"), out_dir, schema=schema)
    old_parts = collect_rows(spark.table(f"{schema}.parts"))

    raw_without_partsupp = replace(raw, locations={PARTSUPP: f"{out_dir}/missing"})
    with pytest.raises(BatchFailedError, match="nightly failed for parts") as exc_info:
        run_batch(raw_without_partsupp, out_dir, batch_id="nightly", schema=schema)
    assert exc_info.value.outcomes == {
        **dict.fromkeys(other_marts, ChainStatus.PUBLISHED),
        "parts": ChainStatus.FAILED,
    }
    assert_rows_equal(spark.table(f"{schema}.parts"), old_parts)

    # Simulate a restart in a new process with an empty catalog: only the output directory persists.
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    orders_files = list_data_files(out_dir, "orders_report")
    outcomes = run_batch(raw, out_dir, batch_id="nightly", schema=schema)
    assert outcomes == {
        **dict.fromkeys(other_marts, ChainStatus.SKIPPED),
        "parts": ChainStatus.PUBLISHED,
    }
    assert list_data_files(out_dir, "orders_report") == orders_files
    assert_matches_sql(
        describe_marts(spark, schema), SQL_DEFINITIONS["report_batch"], awkward_lake
    )


def test_incremental_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, out_dir, schema
):
    initial_orders = make_records(
        "o_orderkey o_orderdate",
        (1, date(2024, 3, 5)),
        (2, date(2024, 4, 5)),
        (3, None),
    )
    lake = write_lake(tmp_path / "lake", {ORDERS: initial_orders})
    orders_report_incremental(spark, lake, out_dir, schema)
    april_files = list_data_files(out_dir, "orders_by_month", "O_MONTH=2024-04")

    late_orders = [
        (4, date(2024, 3, 9), NEW_YEAR),
        (5, None, NEW_YEAR),
        (6, date(2024, 12, 1), NEW_YEAR),
    ]
    append_data_file(
        lake, ORDERS, make_records("o_orderkey o_orderdate o_loaded_at", *late_orders)
    )
    for _ in range(2):
        orders_report_incremental(spark, lake, out_dir, schema)
        assert_rows_equal(
            spark.table(f"{schema}.orders_by_month").select(
                "O_MONTH", "orders_count", "refreshed"
            ),
            [
                ("2024-03", 2, True),
                ("2024-04", 1, False),
                ("2024-12", 1, True),
                (None, 2, True),
            ],
        )
    assert (
        april_files
        and list_data_files(out_dir, "orders_by_month", "O_MONTH=2024-04")
        == april_files
    )


def test_upsert_rewrites_only_affected_buckets_and_is_idempotent(
    spark, tmp_path, out_dir, schema
):
    high_key = 4 * MIN_BUCKET_WIDTH
    lake = write_lake(
        tmp_path / "lake",
        {
            LINEITEM: make_records(
                "l_orderkey l_linenumber", (1, 1), (2, 1), (high_key, 1)
            )
        },
    )
    lineitems_report_upsert(spark, lake, out_dir, schema)
    unaffected_files = list_data_files(out_dir, "lineitems_by_order", "key_bucket=3")

    append_data_file(
        lake,
        LINEITEM,
        make_records(
            "l_orderkey l_linenumber l_loaded_at", (2, 2, NEW_YEAR), (3, 1, NEW_YEAR)
        ),
    )
    for _ in range(2):
        lineitems_report_upsert(spark, lake, out_dir, schema)
        assert_rows_equal(
            spark.table(f"{schema}.lineitems_by_order").select(
                "L_ORDERKEY", "count", "origin"
            ),
            [
                (1, 1, "kept"),
                (2, 2, "updated"),
                (3, 1, "inserted"),
                (high_key, 1, "kept"),
            ],
        )
    assert (
        unaffected_files
        and list_data_files(out_dir, "lineitems_by_order", "key_bucket=3")
        == unaffected_files
    )


def test_restatement_publishes_new_version_and_retains_previous(
    spark, awkward_lake, out_dir, schema
):
    orders_mart_restatement(spark, awkward_lake, out_dir, schema)
    version_dirs = sorted(
        {str(path.parent) for path in list_data_files(out_dir, "orders_restated")}
    )
    old_count, new_count = (
        spark.read.parquet(path).agg(F.sum("orders_count")).first()[0]
        for path in version_dirs
    )
    assert 0 < old_count < new_count
    assert_matches_sql(
        spark.table(f"{schema}.orders_restated"),
        SQL_DEFINITIONS["orders_report"],
        awkward_lake,
    )


def test_wide_table_is_partitioned_by_order_month(spark, awkward_lake, out_dir, schema):
    order_lines_wide(spark, awkward_lake, out_dir, schema)
    partitions_sql = """SELECT DISTINCT 'o_month=' || coalesce(strftime(o_orderdate, '%Y-%m'), '__HIVE_DEFAULT_PARTITION__')
        FROM current_lines LEFT JOIN current_orders ON o_orderkey = l_orderkey"""
    wide_df = spark.table(f"{schema}.order_lines")
    assert_rows_equal(
        {(path.parent.name,) for path in list_data_files(out_dir)},
        query_duckdb(awkward_lake, partitions_sql),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*o_month",
        get_executed_plan(wide_df.filter("o_month = '2024-01'")),
    )
    assert wide_df.count() == len(query_duckdb(awkward_lake, "FROM current_lines"))


def test_star_load_keeps_surrogate_keys_stable_and_updates_facts_for_late_orders(
    spark, tmp_path, out_dir, schema
):
    first_load = datetime(2023, 1, 1)
    tables = {
        LINEITEM: make_records(
            "l_orderkey l_linenumber l_extendedprice l_loaded_at",
            (1, 1, 2.0, first_load),
            (2, 1, 3.0, first_load),
        ),
        ORDERS: make_records(
            "o_orderkey o_custkey o_loaded_at",
            (1, 50, first_load),
            (1, 70, NEW_YEAR),
            (2, 10, NEW_YEAR),
        ),
        CUSTOMER: make_records(
            "c_custkey c_name c_loaded_at",
            (70, "old", first_load),
            (70, "new", NEW_YEAR),
            (50, "late", NEW_YEAR),
        ),
    }
    lake = write_lake(tmp_path / "lake", tables)
    expected_members = [
        (0, None, 1, "unknown"),
        (1, 50, 1, "completed"),
        (2, 70, 1, "known"),
        (3, 10, 2, "inferred"),
    ]
    for _ in range(2):
        customers_df = warehouse_star_load(spark, lake, out_dir, schema).filter(
            "dimension = 'customer'"
        )
        assert_rows_equal(
            customers_df.select(*DIMENSION_MEMBER_COLUMNS), expected_members
        )
        assert_rows_equal(
            spark.table(f"{schema}.fact_lines").select("l_orderkey", "customer_key"),
            [(1, 2), (2, 3)],
        )
        names_df = spark.table(f"{schema}.dim_customer").select(
            "surrogate_key", "c_name"
        )
        assert_rows_equal(names_df, enumerate([None, "late", "new", None]))

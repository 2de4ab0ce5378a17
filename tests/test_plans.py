"""Test that the reports' physical plans avoid unnecessary reads, shuffles and broadcasts."""

import re

import pytest
from pyspark.sql.functions import expr

from cratebook.marts.refresh import summarise_changed_orders
from cratebook.marts.reports import (
    CUSTOMERS_MART,
    LINEITEMS_MART,
    MARTS,
    ORDERS_MART,
    PARTS_MART,
)
from cratebook.operators.bloom import bloom_filter_rows
from cratebook.sources.raw import RawLayer
from cratebook.sources.tables import LINEITEM
from tests.support.session import (
    get_executed_plan,
    create_non_adaptive_session,
    find_plan_nodes,
    create_shuffle_session,
)


@pytest.fixture(scope="module")
def large(spark, awkward_lake) -> RawLayer:
    """Return a raw layer whose session treats every table as too large to broadcast."""
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return RawLayer(session, awkward_lake)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_report_prunes_columns_and_avoids_forced_broadcasts_and_python_udfs(
    large, mart
):
    plan = get_executed_plan(mart.report(large))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)
    assert read_schemas and not re.search(
        "comment|address|phone|loaded_at", read_schemas
    )


def test_lineitems_report_aggregates_with_single_scan_and_shuffle(large):
    plan = get_executed_plan(LINEITEMS_MART.report(large))
    operators = re.findall(r"Aggregate(?=\()|Exchange|Sort |FileScan", plan)
    assert operators == ["Aggregate", "Exchange", "Aggregate", "FileScan"]


def test_parts_report_excludes_string_columns_from_partsupp_and_histogram_shuffles(
    spark, awkward_lake
):
    report_df = PARTS_MART.report(
        RawLayer(create_non_adaptive_session(spark), awkward_lake)
    )
    shuffle_schemas = [
        node.schema().catalogString() for node in find_plan_nodes(report_df, "Exchange")
    ]
    large_shuffle_schemas = [
        schema for schema in shuffle_schemas if re.search("ps_partkey|value", schema)
    ]
    assert large_shuffle_schemas and not any(
        "string" in schema for schema in large_shuffle_schemas
    )


def test_upsert_filters_and_partially_aggregates_lineitems_before_single_shuffle(large):
    plan = get_executed_plan(
        summarise_changed_orders(large.read(LINEITEM), "2025-01-01")
    )
    plan_above_scan, _, scan = plan.partition("FileScan")
    operators = re.findall(r"Aggregate(?=\()|Exchange|\w+Join", plan_above_scan)
    assert operators == ["Aggregate", "Exchange", "Aggregate", "BroadcastHashJoin"]
    assert "GreaterThanOrEqual(l_orderkey" in scan.partition("\n")[0]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_with_skewed_sections(
    spark,
):
    df = spark.range(2_000_000).selectExpr("nullif(id, 7) AS key")
    keys_df = df.filter("key IS NULL OR key % 1000 = 0 OR key >= 1000000")
    filtered_df = bloom_filter_rows(
        df, keys_df, "key", expr("coalesce(key, 0) div 1000000")
    )
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.filter("key < 1000000").count() < 2_000


def test_current_rows_are_partially_aggregated_before_shuffle(large):
    plan = get_executed_plan(large.current(LINEITEM, "l_quantity"))
    assert "partial_max_by" in plan.partition("Exchange")[2]


def test_as_of_filter_is_pushed_down_to_scans(large):
    plan = get_executed_plan(ORDERS_MART.report(large.as_of("2024-01-01")))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert (
        "LessThan(o_loaded_at" in pushed_filters
        and "LessThan(c_loaded_at" in pushed_filters
    )


def test_nation_and_region_tables_are_auto_broadcast(spark, awkward_lake):
    plan = get_executed_plan(CUSTOMERS_MART.report(RawLayer(spark, awkward_lake)))
    assert set(re.findall(r"\w+Join", plan)) == {"BroadcastHashJoin"}

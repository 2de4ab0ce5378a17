"""Test that shared operators match their standard equivalents and spread skewed keys across tasks."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from cratebook.functions.dates import hour_start
from cratebook.functions.money import money_sum
from cratebook.operators.joins import lookup_join, with_group_totals
from cratebook.operators.ordered import (
    next_non_null,
    group_sum,
    row_number,
    previous_non_null,
    running_sum,
    sliced_window,
    top_n_per_group,
)
from cratebook.operators.quantiles import exact_quantiles, percentile, upper_median
from cratebook.operators.versions import get_latest_records, as_of_join
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.session import get_executed_plan, create_shuffle_session


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    session = create_shuffle_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    facts_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = get_latest_records(
        session.range(9_000).selectExpr("id div 2 AS key", "id AS version"),
        ["key"],
        "version",
        ["version"],
    )

    def get_aggregation_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("version"))
        )

    assert "skew=true" in get_aggregation_plan(lookup_join(facts_df, lookup_df, "key"))
    assert "skew=true" not in get_aggregation_plan(
        facts_df.join(lookup_df, "key", "left")
    )


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = spark.sql("VALUES (1), (2), (NULL) AS rows(key)")
    lookup_df = spark.sql("VALUES (1, 'one'), (NULL, 'none') AS names(id, name)")
    assert_rows_equal(
        lookup_join(df, lookup_df, {"key": "id"}), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, {"key": "id"}, "inner", null_safe=True),
        [(1, "one"), (None, "none")],
    )


def test_group_totals_treat_null_as_a_group(spark):
    df = spark.sql("VALUES (NULL, 1), (NULL, 2), ('a', 4) AS rows(name, value)")
    assert_rows_equal(
        with_group_totals(df, ["name"], total=F.sum("value")),
        [(None, 1, 3), (None, 2, 3), ("a", 4, 4)],
    )


@pytest.mark.parametrize("group", [["key"], []], ids=["per group", "over all rows"])
def test_sliced_window_matches_native_window(shuffling, group):
    df = shuffling.range(600).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 5 WHEN id % 2 = 0 THEN id % 11 END AS key",
        "nullif(id, 301) AS time",
        "id % 7 - 3 AS amount",
        "if(id % 293 = 4, id, NULL) AS rare",
    )
    amount, sparse = col("amount"), col("rare")
    measures = {
        "place": row_number(),
        "so_far": running_sum(amount),
        "total": group_sum(amount),
    }
    actual_df = sliced_window(
        df,
        group,
        ["time"],
        **measures,
        before=previous_non_null(sparse),
        after=next_non_null(sparse),
    )

    over = f"OVER ({'PARTITION BY key' if group else ''} ORDER BY time ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"count(*) {over} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"sum(amount) {over} UNBOUNDED PRECEDING AND CURRENT ROW)",
        f"sum(amount) {over} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        f"last(rare, true) {over} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"first(rare, true) {over} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_top_n_per_group_applies_partial_limit_before_shuffle(shuffling):
    top_df = top_n_per_group(
        shuffling.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [desc("id")],
        limit=2,
    )
    assert_rows_equal(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "Partial" in get_executed_plan(top_df).partition("Exchange")[2]


def test_exact_quantiles_handle_ties_zeros_and_negatives(shuffling):
    rng = random.Random(2)
    groups = {
        "spread": [
            round(rng.lognormvariate(0, 6) * rng.choice([-1, 0, 1]), 2)
            for _ in range(12_001)
        ],
        "close": [1e9 + rng.randrange(500) / 100 for _ in range(6_000)],
        None: [7.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = shuffling.createDataFrame(
        [*rows, ("empty", None)], "name string, value double"
    )
    ranks = {"p1": percentile(1), "p50": percentile(50), "upper": upper_median}

    def compute_expected(values: list[float]) -> tuple:
        positions = (
            math.ceil(len(values) / 100),
            math.ceil(len(values) / 2),
            len(values) // 2 + 1,
        )
        return len(values), *(sorted(values)[position - 1] for position in positions)

    assert_rows_equal(
        exact_quantiles(df, ["name"], "value", ranks),
        [(key, *compute_expected(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("value", ["'old'", "1.5D"])
def test_get_latest_records_preserves_nulls(spark, value):
    df = spark.sql(
        f"VALUES (1, 1, {value}), (1, 2, NULL), (1, 2, NULL) AS rows(key, version, value)"
    )
    assert_rows_equal(
        get_latest_records(df, ["key"], "version", ["value"]), [(1, None)]
    )


@pytest.mark.parametrize(
    "backdate_first, before_any", [(False, None), (True, "morning")]
)
def test_as_of_join_uses_latest_version_on_or_before_fact_date(
    spark, backdate_first, before_any
):
    loads = {
        datetime(2024, 1, 2, 8): "morning",
        datetime(2024, 1, 2, 23): "night",
        datetime(2024, 1, 4): None,
    }
    versions_df = spark.createDataFrame(
        [(1, *load) for load in loads.items()],
        "key int, at timestamp_ntz, value string",
    )
    days = [None, *(date(2024, 1, day) for day in range(1, 5))]
    facts_df = spark.createDataFrame(
        [*((1, day) for day in days), (2, days[2])], "key int, day date"
    )

    joined_df = as_of_join(
        facts_df,
        versions_df,
        ["key"],
        day="day",
        loaded_at="at",
        value="value",
        backdate_first=backdate_first,
    )
    effective_values = zip(
        days, [before_any, before_any, "night", "night", None], strict=True
    )
    assert_rows_equal(
        joined_df,
        [*((1, day, value) for day, value in effective_values), (2, days[2], None)],
    )


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    sums = [
        spark.range(100_000, numPartitions=n).agg(money_sum(lit(0.07))).first()[0]
        for n in (1, 7)
    ]
    assert sums == [7000.0, 7000.0]


def test_hour_start_is_unaffected_by_dst_gap(spark):
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS time")
    assert_rows_equal(
        dst_gap_df.select(hour_start("time")), [(datetime(2024, 3, 10, 2),)]
    )

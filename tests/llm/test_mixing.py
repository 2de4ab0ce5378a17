import math
import random
from collections import Counter, defaultdict

import pytest

from cratebook.llm.mixing import MixConfig, mix_sources, plan_mix
from cratebook.llm.queries import source_mix, assign_source_weights
from tests.llm.support import create_df, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_sampling_rates_are_exponential_in_size_and_meet_source_targets(spark, corpus):
    docs_by_id = {
        doc_id: fields
        for doc_id, *fields in read_table_rows(
            corpus, "documents", "doc_id", "source", "text"
        )
    }
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, corpus).collect():
        source, text = docs_by_id.pop(row.doc_id)
        assert row.size == len(text.encode().split())
        assert (
            row.taken
            in (row.size * math.floor(row.rate), row.size * math.ceil(row.rate))
            and row.rate <= 2
        )
        rows_by_source[source].append(row)

    assert not docs_by_id
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        1.5 * sum(row.source_size for row in first_rows)
    )
    for rows in rows_by_source.values():
        assert sum(row.size * row.rate for row in rows) == pytest.approx(
            rows[0].target, rel=1e-4
        )
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
        log_rate_slopes = [
            math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2
        ]
        assert log_rate_slopes == pytest.approx(
            log_rate_slopes[:1] * len(log_rate_slopes)
        )


def test_weights_follow_code_point_order_and_excess_budget_is_redistributed(spark):
    sizes = {"Z": 10, "a": 20, "é": 30, None: 40}
    docs = create_df(
        spark,
        [(size, "w w\x0b" * size, source) for source, size in sizes.items()],
        SOURCE_DOCS_SCHEMA,
    )
    weights_df = assign_source_weights(docs)
    assert_rows_equal(weights_df, [("Z", 5), ("a", 2), ("é", 1), (None, 5)])
    # Splitting 150 words 5:2:1:5 caps Z; splitting the remaining 130 2:1:5 caps null; the last 50 split 2:1.
    expected = [("Z", 20.0), ("a", 100 / 3), ("é", 50 / 3), (None, 80.0)]
    assert_rows_equal(plan_mix(docs, weights_df).select("source", "target"), expected)


def test_skewed_source_rounding_meets_target_and_is_independent_of_partitioning(
    shuffling,
):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 60), "hot" if n % 4 else "cold") for n in range(3000)
    ]
    weights_df = create_df(shuffling, [("hot", 3.0), ("cold", 2.0)], WEIGHTS_SCHEMA)
    config = MixConfig(budget=0.9, length_power=0)
    plan, reversed_input_plan = (
        plan_mix(
            create_df(shuffling, doc_rows, SOURCE_DOCS_SCHEMA), weights_df, config
        ).collect()
        for doc_rows in (rows, rows[::-1])
    )
    hot_source_rows = [row for row in plan if row.source == "hot"]
    assert sorted(plan) == sorted(reversed_input_plan)
    assert len({row.rate for row in hot_source_rows}) == 1
    assert sum(row.size * row.copies for row in hot_source_rows) == pytest.approx(
        hot_source_rows[0].target, rel=0.001
    )


def test_upsampling_handles_edge_case_rows_and_preserves_columns(spark):
    included = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c", "s"),
        (2, "long " * 50_000, "s"),
    ]
    excluded = [
        (3, None, "s"),
        (4, " \t", "s"),
        (5, "d", "unweighted"),
        (6, "", "wordless"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, included + excluded, SOURCE_DOCS_SCHEMA)
    )
    weights_df = create_df(
        spark,
        [(None, 1.0), ("s", 1.0), ("wordless", 1.0), ("absent", 1.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = mix_sources(docs, weights_df, MixConfig(budget=5))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_rows(mixed_df, "doc_id", "text", "source")) == Counter(
        included * 2
    )


def test_report_sums_to_target_with_duplicate_rows(spark, tmp_path):
    rows = [(None, "a b", None)] * 10 + [(n, "c", None) for n in range(40)]
    create_df(spark, rows, SOURCE_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = source_mix(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in report) == Counter(row[0] for row in rows)
    assert {(row.source_size, row.target) for row in report} == {(60, 90.0)}
    assert sum(row.taken for row in report) == 90
    assert all(row.taken <= 2 * row.size for row in report)


def test_empty_input_returns_empty_mix(spark):
    docs = create_df(spark, [], SOURCE_DOCS_SCHEMA)
    assert mix_sources(docs, assign_source_weights(docs)).isEmpty()

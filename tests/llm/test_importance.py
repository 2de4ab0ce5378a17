import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from cratebook.llm.importance import (
    BUCKET_BITS,
    PRIOR_NGRAMS,
    gumbel_top_k,
    compute_importance_weights,
)
from cratebook.llm.queries import quality_selection
from tests.llm.support import create_df, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows


def test_weights_are_likelihood_ratios_of_unigrams_and_bigrams(spark):
    def count_ngrams(text: str | None) -> Counter:
        words = (text or "").lower().split()
        return Counter([*words, *pairwise(words)])

    rows = [
        (1, "Good text"),
        (1, "Good text"),
        (2, "buy $$$ now $$$"),
        (None, "good " * 100_000),
        (4, None),
        (5, ""),
    ]
    raw_counts = sum((count_ngrams(text) for _, text in rows), Counter())
    target_counts = count_ngrams("good text")
    num_buckets = 1 << BUCKET_BITS

    def log_ratio(ngram: object) -> float:
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        prior = PRIOR_NGRAMS * num_buckets
        return math.log(
            (target_counts[ngram] + prior * raw_prob)
            / (target_counts.total() + prior)
            / raw_prob
        )

    expected = [
        (
            doc_id,
            count_ngrams(text).total(),
            math.fsum(
                count * log_ratio(ngram) for ngram, count in count_ngrams(text).items()
            ),
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        compute_importance_weights(
            with_conflicting_columns(create_df(spark, rows)), create_df(spark, rows[:1])
        ),
        expected,
    )


def test_sampling_is_proportional_to_weights_and_independent_of_partitioning(shuffling):
    weights_df = shuffling.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sample, repartitioned_sample = (
        sorted(
            collect_rows(gumbel_top_k(df, 1800).filter("selected"), "rank", "doc_id")
        )
        for df in (weights_df, weights_df.repartition(3))
    )
    assert sample == repartitioned_sample and [rank for rank, _ in sample] == list(
        range(1, 1801)
    )
    assert np.bincount([doc_id % 3 for _, doc_id in sample]) == pytest.approx(
        [300, 600, 900], abs=60
    )


def test_selects_exactly_k_rows_with_ties_and_nulls(spark):
    weights_df = create_df(
        spark,
        [(1, 50.0), (1, 50.0), (None, 99.0), (3, None)],
        "doc_id bigint, log_weight double",
    )
    ranked_df = gumbel_top_k(with_conflicting_columns(weights_df), 2).select(
        "doc_id", "rank", "selected"
    )
    assert_rows_equal(
        ranked_df, [(None, 1, True), (1, 2, True), (1, 3, False), (3, 4, False)]
    )


def test_empty_inputs_return_no_rows_or_zero_log_weights(spark):
    empty_df = create_df(spark, [])
    assert gumbel_top_k(compute_importance_weights(empty_df, empty_df), 5).isEmpty()
    assert_rows_equal(
        compute_importance_weights(create_df(spark, [(1, "a b")]), empty_df),
        [(1, 3, 0.0)],
    )


def test_target_distribution_includes_all_high_quality_documents(spark, tmp_path):
    # Synthetic test data.
    docs = spark.range(250_010).selectExpr(
        "id AS doc_id", "if(id < 10, 'junk', 'fine') AS text"
    )
    labels = docs.selectExpr("doc_id", "int(text = 'fine') AS quality")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.union(labels.filter("doc_id % 2 = 0")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    expected_df = compute_importance_weights(docs, docs.filter("text = 'fine'")).filter(
        "doc_id < 20"
    )
    weights_df = quality_selection(spark, str(tmp_path)).filter("doc_id < 20")
    assert_rows_equal(
        weights_df.select("doc_id", "log_weight"),
        collect_rows(expected_df, "doc_id", "log_weight"),
    )


def test_selection_favours_high_quality_documents(spark, corpus):
    selected_by_id = dict(
        collect_rows(quality_selection(spark, corpus), "doc_id", "selected")
    )
    labels = read_table_rows(corpus, "labels", "doc_id", "quality")
    low_quality_rate, high_quality_rate = (
        np.mean(
            [selected_by_id[doc_id] for doc_id, quality in labels if quality == value]
        )
        for value in (0, 1)
    )
    assert low_quality_rate < 0.15 and high_quality_rate > 0.95

import random

import pytest

from cratebook.definitions import load_sql_definition
from cratebook.llm import corpus as corpus_passes
from cratebook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from cratebook.llm.queries import benchmark_contamination
from tests.llm.support import create_df, plain_words, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ROWS = [
    (1, "a b c d e f g h i j k"),
    (2, "Élan vital"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
]
CLEAN_DOCS = [
    (1, "a b c d e f g h i"),
    (2, "élan vital"),
    (3, None),
    (None, ""),
    (5, "same id"),
    (6, "x"),
    (6, "x"),
]
CONTAMINATED_DOCS = [
    (5, "« (B, c_d E f g h i j K) » end"),
    (7, "x " * 100_000 + "Élan VITAL!"),
    *[(8, "- nameless item")] * 2,
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(create_df(spark, CLEAN_DOCS + CONTAMINATED_DOCS))


@pytest.fixture(scope="module")
def findings(spark, docs):
    return find_contamination(
        docs,
        with_conflicting_columns(
            create_df(spark, BENCHMARK_ROWS * 2, BENCHMARK_SCHEMA)
        ),
    )


def test_findings_match_sql_definition(spark, corpus):
    report_df = benchmark_contamination(spark, corpus)
    assert not report_df.filter("contaminated").isEmpty()
    assert_matches_sql(
        report_df, load_sql_definition("llm", "benchmark_contamination"), corpus
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 2_500], ids=["at once", "in parts"]
)
def test_overlapping_ngrams_of_all_lengths_match_brute_force(
    shuffling, max_broadcast_bytes
):
    rng = random.Random(1)
    doc_rows = [
        (n, " ".join(rng.choices("abcde", k=rng.randrange(40)))) for n in range(200)
    ]
    benchmark_rows = [
        (n, " ".join(rng.choices("abcde", k=1 + n % 9))) for n in range(1, 16)
    ]

    def reference_scan(doc_id: int, text: str) -> tuple:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, item_text.split()) for item_id, item_text in benchmark_rows
        ):
            for ngram in (
                item_words[n : n + 4] for n in range(max(len(item_words) - 3, 1))
            ):
                for start in (
                    n for n in range(len(words)) if words[n : n + len(ngram)] == ngram
                ):
                    hit_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(str(item_id))
        starts = sorted(n for n in hit_positions if n - 1 not in hit_positions)
        stops = sorted(n + 1 for n in hit_positions if n + 1 not in hit_positions)
        return (
            doc_id,
            len(words),
            len(hit_positions),
            starts,
            stops,
            sorted(matched_ids),
        )

    findings_df = find_contamination(
        create_df(shuffling, doc_rows),
        create_df(shuffling, benchmark_rows, BENCHMARK_SCHEMA),
        4,
        max_broadcast_bytes,
    )
    actual_df = findings_df.select(
        "doc_id", "n_words", "n_hit", "spans.start", "spans.stop", "item_ids"
    )
    assert_rows_equal(actual_df, [reference_scan(*row) for row in doc_rows])


def test_find_contamination_handles_edge_case_rows(findings):
    clean = [(1, 9), (2, 2), (3, 0), (None, 0), (5, 2), (6, 1)]
    contaminated = [(5, 13, 10, ["1"]), (7, 100_002, 2, ["2"]), (8, 2, 2, [])]
    assert_rows_equal(
        findings.select("doc_id", "n_words", "n_hit", "item_ids"),
        [(*row, 0, []) for row in clean] + contaminated,
    )


@pytest.mark.parametrize("max_broadcast_rows", [100, 0], ids=["broadcast", "shuffled"])
def test_contaminated_documents_are_dropped(
    docs, findings, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus_passes, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    clean_df = drop_contaminated(docs, findings)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), CLEAN_DOCS)


def test_only_contaminated_spans_are_removed(docs, findings):
    clean_df = remove_contaminated_spans(docs, findings)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [*CLEAN_DOCS, (5, "« (» end"), (7, "x " * 100_000), *[(8, "- ")] * 2],
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    assert find_contamination(
        create_df(spark, []), create_df(spark, BENCHMARK_ROWS, BENCHMARK_SCHEMA)
    ).isEmpty()
    unmatched_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(unmatched_df.select("n_words", "n_hit"), [(2, 0)])

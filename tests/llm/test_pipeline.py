import random
from collections import Counter
from itertools import accumulate

import corpus_pipeline
from cratebook.llm.queries import read_table
from cratebook.workspace import materialize
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_pipeline_applies_each_stage_and_filters_keep_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    clean = [
        (n, generate_text(rng, 120, alphabets[lang]), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 30)
    ]
    clean.append((60, generate_text(rng, 5_000, alphabets["aa"]), None, None))
    benchmark_text = generate_text(rng, 20, alphabets["aa"])
    invalid = [
        (100, None, "aa", "s0"),
        (101, "", None, "s0"),
        (102, "1 2 3", "bb", "s1"),
    ]
    duplicates = [
        clean[0],
        (103, *clean[1][1:]),
        (104, f"{clean[2][1]} abc", "aa", "s2"),
    ]
    contaminated = [
        (105, f"{generate_text(rng, 99, alphabets['aa'])} {benchmark_text}", "aa", "s0")
    ]
    documents = with_conflicting_columns(
        create_df(spark, clean + invalid + duplicates + contaminated, CORPUS_SCHEMA)
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    results = [read_table(spark, str(tmp_path), "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, language_filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(collect_rows(result, "doc_id")) for result in results
    )

    assert all(result.dtypes == documents.dtypes for result in results[:-1])
    assert language_filtered == Counter(
        row[:1] for row in clean + duplicates + contaminated
    )
    assert deduplicated == Counter(row[:1] for row in clean + contaminated)
    assert decontaminated == Counter(row[:1] for row in clean)
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and tokenized == mixed
    )
    starts, lengths = zip(
        *sorted(collect_rows(results[-1], "start", "n_tokens")), strict=True
    )
    assert starts == tuple(accumulate(lengths[:-1], initial=0))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

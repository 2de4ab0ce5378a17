import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm.language import (
    TRAINER,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from cratebook.llm.queries import document_languages
from tests.llm.support import (
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"el": "αβγδεζη", "la": "abcdefg", "ru": "бвгджзи"}


def generate_labelled_rows(count: int, mislabelled: float = 0.0) -> list[tuple]:
    rng, languages = random.Random(1), list(ALPHABETS)
    return [
        (
            n,
            generate_text(rng, 12, ALPHABETS[languages[n % 3]]),
            languages[(n + (rng.random() < mislabelled)) % 3],
        )
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (900, None, "xx"),
        (901, "123", "xx"),
        (902, "abc", None),
        (None, "abc", "la"),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_df(
                spark,
                generate_labelled_rows(150) * 2 + invalid_rows,
                LABELLED_DOCS_SCHEMA,
            )
        )
    )


def test_identifies_languages_of_held_out_documents(spark, corpus):
    lang_by_id = dict(read_table_rows(corpus, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(lang_by_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == lang_by_id[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_identify_languages_handles_edge_case_texts(spark, model):
    greek_with_latin_prefix = "abc " * 20 + generate_text(
        random.Random(2), 60_000, ALPHABETS["el"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "БВГ ДЖЗ"),
        (5, greek_with_latin_prefix),
        (6, "fade"),
        (6, "fade"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), model
    )
    undetermined = [(doc_id, "und", True) for doc_id in (1, 2, 3)]
    identified = [
        (None, "ru", False),
        (5, "el", False),
        (6, "la", False),
        (6, "la", False),
    ]
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "lang_pred", "score = 0"),
        undetermined + identified,
    )


def test_unknown_scripts_and_unwanted_languages_are_rejected(spark, model):
    docs = with_conflicting_columns(
        create_df(spark, [(1, "bad cab"), (2, "αβγ δεζ"), (3, "你好世界"), (4, None)])
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])
    assert_rows_equal(filter_by_language(docs, model, ["el"]).select("doc_id"), [(2,)])


def test_calibrated_scores_match_label_accuracy_and_l1_gives_sparse_weights(
    spark, model
):
    rows = generate_labelled_rows(1500, mislabelled=0.2)
    noisy_model = train_language_model(
        create_df(spark, rows, LABELLED_DOCS_SCHEMA),
        trainer=replace(TRAINER, l1=1.0, shard_examples=400),
    )
    scores = (
        noisy_model.predict(pa.array([text for _, text, _ in rows[:500]]))
        .field("score")
        .to_numpy()
    )
    assert scores.mean() == pytest.approx(0.8, abs=0.05)
    assert np.mean(noisy_model.weights == 0) > 0.5 > np.mean(model.weights == 0)


def test_language_is_undetermined_without_training_examples(spark):
    empty_df = create_df(spark, [], LABELLED_DOCS_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert_rows_equal(
        identify_languages(create_df(spark, [(1, "abc")]), empty_model),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(
        filter_by_language(
            create_df(spark, [(1, "abc"), (2, "123"), (3, None)]), empty_model
        ),
        [(1, "abc")],
    )

import random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cratebook.llm.queries import document_toxicity, read_table
from cratebook.llm.toxicity import (
    TRAINER,
    ToxicityChain,
    score_toxicity,
    train_toxicity_chain,
)
from tests.llm.support import (
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.lakes import sample_lake_path

LABELS_SCHEMA = "doc_id bigint, insult boolean, threat boolean"
CATEGORIES = {"insult": "insult", "threat": "threat", "toxic": "insult OR threat"}
# Nonsense words used as placeholders for toxic terms.
INSULT, THREAT = "snarfblat", "grumwald"
NEUTRAL_WORDS = generate_text(random.Random(0), 50).split()


def train(docs: DataFrame, labels: DataFrame, **options: object) -> ToxicityChain:
    return train_toxicity_chain(
        docs,
        labels,
        {name: expr(label_expr) for name, label_expr in CATEGORIES.items()},
        **options,
    )


def text(rng: random.Random, *toxic_terms: str) -> str:
    return " ".join([*rng.choices(NEUTRAL_WORDS, k=30), *toxic_terms])


@pytest.fixture(scope="module")
def training(spark) -> tuple:
    """Return the trained classifier chain and each classifier's training examples and fitted weights."""
    rng, fit_calls = random.Random(1), []
    labels = [(n, n % 5 == 0, n % 7 == 0) for n in range(400)]
    docs = [
        (n, text(rng, INSULT * insult, THREAT * threat)) for n, insult, threat in labels
    ]
    docs += [(400, None), (401, ""), (None, INSULT), (402, text(rng, THREAT))]
    labels += [
        (400, False, None),
        (401, None, None),
        (None, True, True),
        (402, None, True),
        labels[0],
    ]

    class RecordingTrainer:
        def fit(self, examples, *args):
            fit_calls.append((examples.collect(), TRAINER.fit(examples, *args)))
            return fit_calls[-1][1]

    tables = with_conflicting_columns(create_df(spark, docs)), with_conflicting_columns(
        create_df(spark, labels, LABELS_SCHEMA)
    )
    return train(*tables, trainer=RecordingTrainer()), fit_calls


def test_predicts_each_category_for_unseen_and_edge_case_texts(spark, training):
    rng = random.Random(2)
    long_text = " ".join(
        [text(rng) for _ in range(1000)]
        + [text(rng, INSULT, INSULT) for _ in range(1000)]
    )
    rows = [
        (1, text(rng, INSULT.upper())),
        (2, text(rng, THREAT)),
        (3, text(rng)),
        (4, None),
        (None, ""),
        (6, long_text),
    ]
    scores_df = score_toxicity(
        with_conflicting_columns(create_df(spark, rows + rows[:1])), training[0]
    )
    flagged = [
        (1, True, False, True),
        (1, True, False, True),
        (2, False, True, True),
        (6, True, False, True),
    ]
    clean = [(doc_id, False, False, False) for doc_id in (3, 4, None)]
    assert_rows_equal(scores_df.select("doc_id", *CATEGORIES), flagged + clean)


def test_downstream_classifier_trains_on_out_of_fold_probabilities(training):
    chain, [(first_examples, first_weights), (second_examples, _), _] = training
    assert all(row.targets[row.fold] is None for row in first_examples)
    for row in second_examples:
        logit = first_weights[row.features[:-1], row.fold] @ row.amounts[:-1]
        assert row.amounts[-1] == pytest.approx(1 / (1 + np.exp(-logit)))
    insult_weight, threat_weight, _ = chain.weights[-3:, 2]
    assert insult_weight > 0 and threat_weight > 0


def test_feature_selection_keeps_weaker_term_when_another_category_dominates(spark):
    rng = random.Random(3)
    # Synthetic insult text with over 20,000 terms, each a stronger signal than the threat term.
    long_insult = generate_text(rng, 14_000)
    labels = [(n, n < 30, 30 <= n < 48) for n in range(200)]
    docs = [
        (n, text(rng, long_insult * insult, THREAT * threat))
        for n, insult, threat in labels
    ]
    chain = train(create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA))
    scores_df = score_toxicity(
        create_df(spark, [(1, text(rng, THREAT)), (2, text(rng))]), chain
    )
    assert_rows_equal(scores_df.select("doc_id", "threat"), [(1, True), (2, False)])
    assert len(chain.vocabulary) > 20_000


def test_flags_no_documents_without_training_labels(spark):
    docs = create_df(spark, [(1, INSULT)])
    chain = train(docs, create_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(
        score_toxicity(docs, chain), [(1, 0.0, 0.0, 0.0, False, False, False)]
    )
    assert score_toxicity(create_df(spark, []), chain).isEmpty()


def test_recall_and_precision_on_held_out_documents(spark, tmp_path):
    corpus = sample_lake_path("sf0.1")
    labels = read_table(spark, corpus, "labels")
    labelled_df = read_table(spark, corpus, "documents").join(
        labels, "doc_id", "left_semi"
    )
    labelled_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    labels.filter("doc_id % 5 != 0").write.parquet(f"{tmp_path}/labels.parquet")

    held_out_df = document_toxicity(spark, str(tmp_path)).filter("doc_id % 5 = 0")
    flagged_ids = {row.doc_id for row in held_out_df.collect() if row.toxic}
    toxic_ids = {
        doc_id
        for doc_id, label in read_table_rows(corpus, "labels", "doc_id", "toxic")
        if label and doc_id % 5 == 0
    }
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(toxic_ids)
    assert len(flagged_ids & toxic_ids) >= 0.95 * len(flagged_ids)

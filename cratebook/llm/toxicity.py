"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression on a text's terms and on the probabilities of the preceding
categories. Training on in-sample predictions would overweight those probabilities, so the chain uses
out-of-fold predictions: each classifier is fitted once per held-out fold, and once on all folds for inference.
The same out-of-fold predictions are used to tune each category's decision threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    arrow_udf,
    col,
    count_if,
    element_at,
    explode,
    lit,
    log,
    pmod,
    size,
    try_divide,
    when,
    xxhash64,
)

from cratebook.llm.corpus import (
    broadcast_model,
    sample_labelled_docs,
    map_texts,
    deduplicate_by_doc_id,
)
from cratebook.llm.ftrl import Ftrl, TrainingProblem, SparseRows, sigmoid
from cratebook.llm.words import TokenizedTexts, to_list_array
from cratebook.workspace import materialize

STEM_BYTES = 6
# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83
THRESHOLDS = sigmoid(np.linspace(-6, 6, 49))
TRAINER = Ftrl(
    learning_rate=30.0, smoothing=0.1, l1=0.05, l2=0.0003, epochs=2, passes_per_epoch=3
)


def _hash_terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and its stem. Stems let inflected forms share a feature."""
    hashes = np.stack([words.hashes(), ~words.hashes(STEM_BYTES)], axis=1)
    return np.repeat(words.rows, 2), hashes.ravel().view(np.int64)


def _vectorize_texts(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Return the square root of each vocabulary term's frequency, normalised by text length, plus an intercept."""
    words = TokenizedTexts(pc.utf8_lower(texts))
    n_features = len(vocabulary) + 1
    rows, terms = _hash_terms(words)
    term_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(term_ids >= 0)
    intercepts = np.arange(len(texts)) * n_features + len(vocabulary)
    flat_indices, counts = np.unique(
        np.append(rows[matched] * n_features + term_ids[matched], intercepts),
        return_counts=True,
    )
    rows, features = np.divmod(flat_indices, n_features)
    frequencies = counts / np.where(features == len(vocabulary), 1, words.counts[rows])
    return SparseRows(len(texts), rows, features, np.sqrt(frequencies))


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain.

    ``weights`` has one column per category, and rows for the terms, the intercept and the categories.
    """

    categories: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each category's probabilities, followed by each category's boolean predictions."""
        logits = _vectorize_texts(texts, self.vocabulary).times(self.weights)
        probabilities = []
        for category, chain_weights in enumerate(
            self.weights[len(self.vocabulary) + 1 :]
        ):
            probabilities.append(sigmoid(logits[:, category]))
            logits += probabilities[-1][:, None] * chain_weights
        return [*probabilities, *(np.array(probabilities) >= self.thresholds[:, None])]


def train_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, Column],
    *,
    n_folds: int = 3,
    max_examples: int = 30_000,
    trainer: Ftrl = TRAINER,
) -> ToxicityChain:
    """Fit the chain on the full texts of at most ``max_examples`` documents whose ``doc_id`` is in ``labels``.

    ``categories`` defines, in chain order, each category's ground truth as a condition on ``labels`` and ``text``.
    Where it is null, the row trains only the other categories. Labels are deduplicated, and one text is kept
    per id. A category with no positive examples is never predicted, so without labels nothing is flagged.
    The vocabulary contains every training term that is significantly associated with a category.
    """
    texts = deduplicate_by_doc_id(
        sample_labelled_docs(docs.select("doc_id", "text"), labels, max_examples)
    )
    sample = texts.join(labels.drop("text"), "doc_id").select(
        "doc_id",
        "text",
        pmod(xxhash64("text"), lit(n_folds)).alias(
            "fold"
        ),  # keep duplicate texts in the same fold
        F.array(*(label.cast("double") for label in categories.values())).alias(
            "truths"
        ),
    )
    sample = materialize(sample.distinct())
    vocabulary, term_mask, trainable_categories = _select_significant_terms(
        sample, len(categories), n_folds
    )
    examples = materialize(_with_vectors(sample, vocabulary))
    intercept_index = len(vocabulary)
    thresholds = np.full(len(categories), 0.5)
    weights = np.zeros((intercept_index + 1 + len(categories), len(categories)))
    weights[intercept_index] = -np.inf
    for category in trainable_categories:
        targets = F.array(
            *(
                when(col("fold") != holdout, col("truths")[category])
                for holdout in range(n_folds + 1)
            )
        )
        feature_mask = np.vstack(
            [term_mask[:, category], np.ones((1 + len(categories), n_folds + 1), bool)]
        )
        problem = TrainingProblem(
            lambda batch: _to_sparse_rows(batch["features"], batch["amounts"]),
            sigmoid,
            feature_mask,
        )
        fold_weights = trainer.fit(examples.withColumn("targets", targets), problem)
        weights[:, category] = fold_weights[:, n_folds]
        examples = materialize(
            _with_out_of_fold_feature(
                examples, fold_weights, intercept_index + 1 + category
            )
        )
        thresholds[category] = _tune_threshold(
            examples, element_at("amounts", -1), col("truths")[category]
        )
    return ToxicityChain(list(categories), vocabulary, weights, thresholds)


def _select_significant_terms(
    sample: DataFrame, n_categories: int, n_folds: int
) -> tuple[np.ndarray, np.ndarray, Sequence[int]]:
    """Return the terms that pass the G-test, a term mask per category and fold, and the categories with positives.

    Each model's terms are selected without its held-out fold, to avoid leaking that fold into its predictions.
    """
    models = [
        (category, holdout)
        for category in range(n_categories)
        for holdout in range(n_folds + 1)
    ]
    count_exprs = [
        count_if((col("truths")[category] == label) & (col("fold") != holdout)).alias(
            f"texts_{i}_{label}"
        )
        for i, (category, holdout) in enumerate(models)
        for label in (0, 1)
    ]
    class_totals = np.reshape(
        sample.agg(*count_exprs).first(), (len(models), 2)
    ).tolist()
    terms = map_texts(
        sample,
        lambda texts: [
            to_list_array(
                *_hash_terms(TokenizedTexts(pc.utf8_lower(texts))), len(texts)
            )
        ],
        "terms array<bigint>",
        keep=["fold", "truths"],
    )
    doc_counts = (
        terms.withColumn("term", explode(array_distinct("terms")))
        .groupBy("term")
        .agg(*count_exprs)
    )
    g_stats = [
        _g_statistic([col(f"texts_{i}_0"), col(f"texts_{i}_1")], totals)
        for i, totals in enumerate(class_totals)
    ]
    scored = doc_counts.select("term", F.array(*g_stats).alias("evidence"))
    max_g_stat = array_max("evidence")
    selected = (
        scored.filter(max_g_stat >= MIN_G_STATISTIC)
        .orderBy(max_g_stat.desc(), "term")
        .collect()
    )
    term_mask = (
        np.reshape(
            [row.evidence for row in selected],
            (len(selected), n_categories, n_folds + 1),
        )
        >= MIN_G_STATISTIC
    )
    trainable = [
        category
        for (category, holdout), (_, n_positive) in zip(
            models, class_totals, strict=True
        )
        if holdout == n_folds and n_positive
    ]
    return np.array([row.term for row in selected], np.int64), term_mask, trainable


def _g_statistic(doc_counts: Sequence[Column], class_totals: Sequence[int]) -> Column:
    """Compute the G statistic of a term's per-class ``doc_counts`` against the proportions in ``class_totals``."""
    priors = [total / max(sum(class_totals), 1) for total in class_totals]
    return 2 * sum(
        when(
            count > 0, count * log(try_divide(count, sum(doc_counts) * prior))
        ).otherwise(0.0)
        for count, prior in zip(doc_counts, priors, strict=True)
    )


def _with_vectors(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Replace each text with a sparse vector, stored as ``features`` (indices) and ``amounts`` (values)."""

    def vectorize(texts: pa.Array) -> list[pa.ListArray]:
        n_rows, row_indices, *arrays = _vectorize_texts(texts, vocabulary)
        return [to_list_array(row_indices, values, n_rows) for values in arrays]

    return map_texts(
        sample,
        vectorize,
        "features array<int>, amounts array<double>",
        keep=["doc_id", "fold", "truths"],
    )


def _to_sparse_rows(features: pa.ListArray, values: pa.ListArray) -> SparseRows:
    arrays = (pc.list_parent_indices(features), features.flatten(), values.flatten())
    return SparseRows(len(features), *(array.to_numpy() for array in arrays))


def _with_out_of_fold_feature(
    examples: DataFrame, fold_weights: np.ndarray, feature_index: int
) -> DataFrame:
    """Append each example's out-of-fold probability to its sparse vector as feature ``feature_index``."""

    @arrow_udf("double")
    def predict(features: pa.Array, values: pa.Array, folds: pa.Array) -> pa.Array:
        logits = _to_sparse_rows(features, values).times(fold_weights)
        return pa.array(sigmoid(logits[np.arange(len(folds)), folds.to_numpy()]))

    probability = predict("features", "amounts", "fold")
    return examples.withColumns(
        {
            "features": array_append("features", feature_index),
            "amounts": array_append("amounts", probability),
        }
    )


def _tune_threshold(examples: DataFrame, probability: Column, label: Column) -> float:
    """Return the value in ``THRESHOLDS`` with the highest F1 score, taking the middle one if several tie."""
    labelled = examples.filter(label.isNotNull())
    thresholds_met = size(
        F.filter(lit(THRESHOLDS.tolist()), lambda threshold: probability >= threshold)
    )
    flagged_counts = np.zeros((2, len(THRESHOLDS)))
    n_positive = 0
    for is_positive, n_thresholds, n_texts in (
        labelled.groupBy(label.cast("int"), thresholds_met).count().collect()
    ):
        flagged_counts[is_positive, :n_thresholds] += n_texts
        n_positive += is_positive * n_texts
    f1 = 2 * flagged_counts[1] / (flagged_counts.sum(axis=0) + n_positive)
    best_thresholds = THRESHOLDS[f1 == f1.max()]
    return best_thresholds[len(best_thresholds) // 2]


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Return ``doc_id``, ``<category>_score`` probabilities and ``<category>`` flags for every row of ``docs``.

    Duplicates are kept and texts are never truncated. A null or empty text scores like one with no vocabulary terms.
    """
    broadcast_chain = broadcast_model(docs.sparkSession, chain)
    columns = [
        template.format(category)
        for template in ("`{}_score` double", "`{}` boolean")
        for category in chain.categories
    ]
    return map_texts(
        docs, lambda texts: broadcast_chain.value.predict(texts), ", ".join(columns)
    )

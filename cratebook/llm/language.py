"""Language identification by multinomial logistic regression on TF-IDF character n-grams."""

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, pmod, posexplode, struct

from cratebook.llm.corpus import (
    broadcast_model,
    compute_bucket_counts,
    sample_labelled_docs,
    deduplicate_by_doc_id,
    iter_text_chunks,
    configure_arrow_batch_size,
    sanitized_text,
)
from cratebook.llm.ftrl import Ftrl, TrainingProblem, SparseRows, softmax
from cratebook.workspace import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_SIZE = 3
BUCKET_BITS = 18
# Multiplier for 32-bit Fibonacci hashing.
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# About one in this many examples is held out from training for temperature calibration.
CALIBRATION_MODULUS = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 81)
TRAINER = Ftrl(learning_rate=1.0, smoothing=0.05, l1=0.002, l2=0.01)


def _count_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and count of each text's distinct character n-grams, ignoring case."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << BUCKET_BITS,
        [len(text) for text in padded],
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_SIZE):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[shift:]
        ) * NGRAM_HASH_MULTIPLIER
        in_same_text = rows[shift:] == rows[: len(hashes)]
        keys.append((rows[shift:] | hashes >> (32 - BUCKET_BITS))[in_same_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return *np.divmod(unique_keys.astype(np.int64), 1 << BUCKET_BITS), counts


class TfIdf:
    """TF-IDF vectorizer with L2 normalization. Feature 0 represents all n-grams unseen in training."""

    def __init__(self, doc_freqs: np.ndarray, n_docs: int):
        seen = doc_freqs > 0
        self._feature_of_bucket = (np.cumsum(seen) * seen).astype(np.int32)
        self.idf = 1 + np.log((1 + n_docs) / (1 + np.append(0, doc_freqs[seen])))

    def vectors(self, texts: pa.Array) -> SparseRows:
        rows, buckets, counts = _count_char_ngrams(texts)
        features = self._feature_of_bucket[buckets]
        values = (1 + np.log(counts)) * self.idf[features]
        return SparseRows(
            len(texts),
            rows,
            features,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    tf_idf: TfIdf
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return np.concatenate(
            [self.tf_idf.vectors(chunk["text"]).times(self.weights) for chunk in chunks]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        class_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            probs = softmax(self.logits(texts) / self.temperature)
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            class_ids[has_letter], scores[has_letter] = (
                probs.argmax(axis=1)[has_letter],
                probs.max(axis=1)[has_letter],
            )
        labels = np.array([*self.languages, UNDETERMINED], object)[class_ids]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, max_examples: int = 25_000, trainer: Ftrl = TRAINER
) -> LanguageModel:
    """Train a classifier that predicts ``lang`` from ``text``. The input must also have a ``doc_id`` column.

    Document frequencies are computed over all labelled texts. Weights and temperature are fitted on at
    most ``max_examples`` untruncated texts, one per id. Rows with a null language or no letters are
    ignored; if no rows remain, the returned model has no languages.
    """
    with_lang = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    valid = with_lang.filter(col("text").rlike(LETTER_PATTERN))
    tf_idf = TfIdf(
        compute_bucket_counts(
            valid, lambda texts: _count_char_ngrams(texts)[1], 1 << BUCKET_BITS
        ),
        valid.count(),
    )
    sample = sample_labelled_docs(valid, with_lang, max_examples)
    examples = materialize(
        deduplicate_by_doc_id(sample).withColumn("text", sanitized_text())
    )
    min_id_by_lang = dict(examples.groupBy("lang").agg(F.min("doc_id")).collect())
    languages = sorted(min_id_by_lang)
    if not languages:
        return LanguageModel([], tf_idf, np.zeros((len(tf_idf.idf), 0)))

    examples = examples.withColumn(
        "targets", array(*((col("lang") == lang).cast("double") for lang in languages))
    )
    in_holdout_bucket = pmod(F.hash("doc_id"), lit(CALIBRATION_MODULUS)) == 0
    is_holdout = in_holdout_bucket & ~col("doc_id").isin(*min_id_by_lang.values())
    trainable_mask = np.ones((len(tf_idf.idf), len(languages)), bool)
    problem = TrainingProblem(
        lambda batch: tf_idf.vectors(batch["text"]), softmax, trainable_mask
    )
    model = LanguageModel(
        languages, tf_idf, trainer.fit(examples.filter(~is_holdout), problem)
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter(is_holdout), model)
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimizes log loss.

    A weak prior around 1 prevents a degenerate value when no example is misclassified.
    """
    model_bc = broadcast_model(examples.sparkSession, model)

    @arrow_udf("array<double>")
    def log_losses(texts: pa.Array, targets: pa.Array) -> pa.Array:
        logits = model_bc.value.logits(texts)
        logits -= logits[targets.flatten().to_numpy().reshape(logits.shape) == 1][
            :, None
        ]
        losses = [
            np.logaddexp.reduce(logits / temperature, axis=1)
            for temperature in TEMPERATURES
        ]
        return pa.array(list(np.transpose(losses)))

    losses = examples.select(
        posexplode(log_losses("text", "targets")).alias("choice", "loss")
    )
    total_losses = np.log(TEMPERATURES) ** 2 / 2
    for index, loss in losses.groupBy("choice").sum("loss").collect():
        total_losses[index] += loss
    return float(TEMPERATURES[total_losses.argmin()])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    model_bc = broadcast_model(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model_bc.value.predict(texts)

    return predict(sanitized_text())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for every row, including duplicates.

    Texts are never truncated. Texts that are null or have no letters get ``und`` with score 0, as do all
    texts if the model has no languages. Ties go to the language that sorts first.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all the model's) with a score of at least ``min_score``.

    Texts without letters are always dropped. If the model has no languages, nothing else is dropped by default.
    """
    if languages is None and not model.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    scored = docs.select(
        struct("*").alias("document"),
        _predict_language(docs, model).alias("prediction"),
    )
    is_accepted = col("prediction.lang_pred").isin(*allowed_languages) & (
        col("prediction.score") >= min_score
    )
    return scored.filter(is_accepted).select("document.*")

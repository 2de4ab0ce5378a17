"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights and taking
the top k samples k documents in proportion to their weights, without replacement.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cratebook.llm.corpus import compute_bucket_counts, map_texts
from cratebook.llm.words import (
    GOLDEN_RATIO_64,
    BYTE_CLASSES_WITH_PUNCTUATION,
    TokenizedTexts,
    mix64,
)
from cratebook.operators.ordered import row_number, sliced_window
from cratebook.workspace import materialize

BUCKET_BITS = 14
# Strength of the prior that smooths the target model towards the raw model, in pseudocounts per bucket.
PRIOR_NGRAMS = 10


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram.

    Punctuation runs count as words because they help identify low-quality text.
    """
    words = TokenizedTexts(texts, BYTE_CLASSES_WITH_PUNCTUATION)
    unigrams = words.hashes()
    bigram_starts = np.flatnonzero(words.rows[:-1] == words.rows[1:])
    hashes = np.append(
        unigrams,
        mix64(unigrams[bigram_starts] * GOLDEN_RATIO_64 + unigrams[bigram_starts + 1]),
    )
    return np.append(words.rows, words.rows[bigram_starts]), (
        hashes >> (64 - BUCKET_BITS)
    ).view(np.int64)


def compute_importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_grams`` and ``log_weight`` for every row of ``docs``, including duplicates.

    Each model is fitted on the full ``text`` of every row in its DataFrame. Null and empty texts get a log
    weight of 0, as do all texts if the target is empty.
    """
    raw_counts, target_counts = (
        compute_bucket_counts(df, lambda texts: hash_ngrams(texts)[1], 1 << BUCKET_BITS)
        for df in (docs, target)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + PRIOR_NGRAMS * len(raw_counts) * raw_probs
    log_ratios = np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        rows, buckets = hash_ngrams(texts)
        return [
            np.bincount(rows, minlength=len(texts)),
            np.bincount(rows, log_ratios[buckets], len(texts)),
        ]

    return map_texts(docs, compute_log_weights, "n_grams bigint, log_weight double")


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a sampling ``rank`` and a ``selected`` flag to rows with a ``doc_id`` and a ``log_weight``.

    Exactly ``k`` rows are selected, or all if there are fewer. The noise is a hash of the seed and id, so reruns
    and task retries are deterministic, and duplicate rows get consecutive ranks. Null weights rank last.
    """
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    sort_key = coalesce(log(-log(uniform)) - col("log_weight"), lit(np.inf))
    with_sort_key = materialize(
        weights.select(struct("*").alias("row"), "doc_id", sort_key.alias("turn"))
    )
    ranked = sliced_window(with_sort_key, [], ["turn", "doc_id"], rank=row_number())
    row = (
        col("row")
        .withField("rank", col("rank"))
        .withField("selected", col("rank") <= k)
    )
    return ranked.select(row.alias("row")).select("row.*")

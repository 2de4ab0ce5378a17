import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cratebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cratebook.llm.probminhash import ShingleSets, probability_jaccard, similarity_bound
from tests.llm.support import (
    create_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def weighted_shingles(text: str) -> dict[tuple, float]:
    words = plain_words(text.lower())
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(x: dict, y: dict) -> float:
    if not (common := x.keys() & y.keys()):
        return 0.0
    x_weights, y_weights = (
        np.array([weights.get(element, 0) for element in x | y]) for weights in (x, y)
    )
    return sum(
        count / np.maximum(x_weights / x_weight, y_weights / y_weight).sum()
        for (x_weight, y_weight), count in Counter(
            (x[element], y[element]) for element in common
        ).items()
    )


def reference_clusters(texts: list[str]) -> list[tuple]:
    shingle_sets, labels = list(map(weighted_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and reference_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-9
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, label, labels.count(label), n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts() -> list[str]:
    """Return shuffled texts that are difficult to cluster.

    Covers exact duplicates, variants near the similarity threshold, a transitive chain, near-duplicate
    pairs that share a passage with otherwise unrelated texts, and repeated lines.
    """
    rng = random.Random(1)
    original = generate_text(rng, 100)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 8)
    chain_words = generate_text(rng, 200).split()
    variants = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(60)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 7)]
    shared_passage_texts = [
        f"{passage} {generate_text(rng, rng.randint(12, 30))}" for _ in range(40)
    ]
    near_duplicates = [
        f"{text} {generate_text(rng, 2)}" for text in shared_passage_texts[:25]
    ]
    repeated_lines = [f"{line} " * count for count in (1, 2, 3, 9, 10)]
    texts = [
        *[original] * 80,
        original.upper() + "!",
        *variants,
        *chain,
        *shared_passage_texts,
        *near_duplicates,
        *repeated_lines,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "block_shingles", [400_000, 1_000], ids=["one tile", "many tiles"]
)
def test_clusters_match_all_pairs_comparison(shuffling, hard_texts, block_shingles):
    clusters_df = cluster_near_duplicates(
        create_df(shuffling, enumerate(hard_texts)),
        SimilarityConfig(block_shingles=block_shingles),
    )
    assert_rows_equal(clusters_df.drop("text_hash"), reference_clusters(hard_texts))


def test_signature_collision_rate_approximates_probability_jaccard():
    rng = random.Random(2)
    line = generate_text(rng, 10)
    suffix = generate_text(rng, 20)
    texts = [
        f"{line} {suffix}",
        f"{line} " * 30 + suffix,
        f"{line} " * 3 + generate_text(rng, 9),
        "one",
        "",
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures(8192)
    for a, b in combinations(range(4), 2):
        expected = reference_similarity(
            weighted_shingles(texts[a]), weighted_shingles(texts[b])
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.02
        )
    assert np.array_equal(
        ShingleSets.of(pa.array(texts[1:2]), 5).signatures(8192)[0], signatures[1]
    )


def test_probability_jaccard_matches_reference_and_respects_upper_bound():
    rng = np.random.default_rng(3)
    for num_common in range(1, 30):
        x = rng.dirichlet(np.ones(num_common + 2))
        y = rng.dirichlet(np.ones(num_common + 5))
        similarity = probability_jaccard(x[2:], y[:num_common])
        assert similarity == pytest.approx(
            reference_similarity(dict(enumerate(x, -2)), dict(enumerate(y)))
        )
        assert similarity <= similarity_bound(x[2:].sum(), y[:num_common].sum()) + 1e-12


def test_keeps_one_row_per_cluster_with_edge_case_ids_and_texts(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 60_000)
    words = generate_text(rng, 14).split()
    expected = [
        (1, None),
        (3, ""),
        (5, "?"),
        (6, "Hi there"),
        (8, "twice"),
        (None, "no id"),
        (9, long_text),
        (9, "same id"),
    ]
    duplicates = [
        (2, None),
        (4, ""),
        (7, "hi, THERE"),
        (None, "Hi there"),
        (8, "twice"),
        (10, apply_random_edits(rng, long_text, 100)),
    ]
    expected.append((11, " ".join(words)))
    duplicates.append(
        (12, " ".join(words[:-2]))
    )  # Shares 8 of 10 shingles, exactly at the threshold
    docs = with_conflicting_columns(create_df(spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).isEmpty()

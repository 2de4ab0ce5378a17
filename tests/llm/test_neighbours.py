import math

import numpy as np
import pyarrow as pa
import pytest

from cratebook.definitions import load_sql_definition
from cratebook.llm import neighbours
from cratebook.llm.neighbours import QuantisedBlock, find_nearest_neighbours
from cratebook.llm.queries import embedding_neighbours
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_neighbours_match_sql_definition(spark, corpus):
    assert_matches_sql(
        embedding_neighbours(spark, corpus),
        load_sql_definition("llm", "embedding_neighbours"),
        corpus,
    )


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_bounds_are_tight_and_contain_exact_similarity(dimensions):
    vectors = np.random.default_rng(1).normal(size=(150, dimensions))
    block = QuantisedBlock(pa.table({"vec_id": range(150), "embedding": list(vectors)}))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = np.swapaxes(list(block.cosine_bounds(block)), 0, 1)
    assert np.all(
        (lower <= unit_vectors @ unit_vectors.T)
        & (unit_vectors @ unit_vectors.T <= upper)
    )
    assert np.all(upper - lower < 0.06)


def test_tiled_search_with_duplicate_vectors_matches_brute_force(shuffling):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8))
    vectors[::3] = vectors[0]
    vectors[1::6] = (
        vectors[1] + rng.normal(size=(100, 8)) * 1e-3
    )  # Noise is below the int8 quantisation step
    norms = np.linalg.norm(vectors, axis=1)
    expected = []
    for query_id in range(0, 600, 7):
        scores = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        nearest_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:5]
        expected += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]

    vectors_df = create_df(shuffling, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_rows_equal(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 7 = 0"), vectors_df, block_values=400
        ),
        expected,
    )


def test_skewed_id_keeps_blocks_bounded_and_ranks_by_closest_vector(
    shuffling, monkeypatch
):
    original_search = neighbours._search_tile

    def search_with_size_limit(
        k: int, exclude_self: bool, queries: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        if len(candidates) > 100:
            raise MemoryError(f"a block of {len(candidates)} vectors")
        return original_search(k, exclude_self, queries, candidates)

    monkeypatch.setattr(neighbours, "_search_tile", search_with_size_limit)
    versions = [(1, [3.0, 4.0 + n]) for n in range(300)]
    duplicates = [(2, [0.0, 1.0])] * 300
    query_df = create_df(shuffling, [(0, [1.0, 0.0])], VECTORS_SCHEMA)
    candidates_df = create_df(shuffling, versions + duplicates, VECTORS_SCHEMA)
    assert_rows_equal(
        find_nearest_neighbours(query_df, candidates_df, block_values=100),
        [(0, 1, 1, 0.6), (0, 2, 2, 0.0)],
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows * 4, *enumerate(invalid_vectors, 5), (None, [1.0, 0.0])],
            VECTORS_SCHEMA,
        )
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_rows_equal(find_nearest_neighbours(vectors_df, vectors_df, k=3), expected)


def test_empty_queries_or_candidates_return_no_neighbours(spark):
    vectors_df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(vectors_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    )

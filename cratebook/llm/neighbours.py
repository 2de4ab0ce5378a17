"""Exact nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks, and each task multiplies the codes of one tile (a
pair of blocks). The quantisation errors give lower and upper bounds on each true cosine. Only pairs whose
upper bound reaches the query's k-th largest lower bound are rescored in double precision, which misses no
neighbours. A heap then merges each query's top pairs across all tiles.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
)

MAX_QUANTIZED_VALUE = 127
QUERIES_PER_MATMUL = 64
ROWS_PER_BATCH = 10_000
NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


class QuantisedBlock:
    """Quantised vectors of equal dimension. ``codes * steps`` is within ``errors`` of the unit vectors."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosines exactly and keeps the squares within floating-point range.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        unit_vectors = self.vectors / self.norms[:, None]
        self.steps = (np.abs(unit_vectors).max(axis=1) / MAX_QUANTIZED_VALUE).astype(
            np.float32
        )
        self.codes = np.rint(unit_vectors / self.steps[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.steps[:, None], axis=1
        ).astype(np.float32)

    def cosine_bounds(
        self, candidates: "QuantisedBlock"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each vector, lower and upper bounds on its cosine similarity to each of ``candidates``."""
        # Integer matrix multiplication is slow in NumPy, so cast the codes to floats to use BLAS.
        candidate_codes = candidates.codes.T.astype(np.float32)
        rounding_error = np.finfo(np.float32).eps * (len(candidate_codes) + 8)
        for start in range(0, len(self.ids), QUERIES_PER_MATMUL):
            chunk = slice(start, start + QUERIES_PER_MATMUL)
            cosines = (
                self.codes[chunk].astype(np.float32)
                @ candidate_codes
                * self.steps[chunk, None]
                * candidates.steps
            )
            error_bound = self.errors[chunk, None] * (1 + candidates.errors) + (
                candidates.errors + rounding_error
            )
            yield from zip(cosines - error_bound, cosines + error_bound, strict=True)


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = 1 << 20,
    exclude_own: bool = True,
) -> DataFrame:
    """Find the top ``k`` candidates for each query by cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``. Ties are broken by the smaller id, and ``exclude_own`` excludes candidates with the query's id.
    Rows are ignored if the id is null, or if the vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions never match. Duplicate ids count once, with their
    highest score. Each block holds about ``block_values`` vector elements.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    element_counts = (
        df.agg(F.sum(size("embedding"))).first()[0] or 1 for df in (queries, candidates)
    )
    query_blocks, candidate_blocks = (
        math.ceil(count / block_values) for count in element_counts
    )
    tile_keys = ["dimensions", "query_block", "candidate_block"]
    grouped_queries = _replicate_across_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    ).groupBy(*tile_keys)
    grouped_candidates = _replicate_across_blocks(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    ).groupBy(*tile_keys)
    pairs = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        partial(_search_tile, k, exclude_own),
        "query_id bigint, vec_id bigint, score double",
    )
    pairs_by_query = pairs.repartition("query_id").sortWithinPartitions(
        "query_id", "vec_id"
    )
    return pairs_by_query.mapInArrow(
        partial(_merge_top_k, k),
        "query_id bigint, rank int, vec_id bigint, score double",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value) < math.inf
    )  # Spark orders NaN above infinity
    is_nonzero = exists("embedding", lambda value: value != 0)
    vectors_with_id = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return vectors_with_id.filter(is_finite & is_nonzero)


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector to a block in ``block_col`` and replicate it for every block of the ``other`` side.

    Rows are deduplicated and hashed on both id and embedding, so a frequent id does not skew block sizes.
    """
    return vectors.distinct().select(
        size("embedding").alias("dimensions"),
        pmod(F.hash("vec_id", "embedding"), lit(num_blocks)).alias(block_col),
        explode(sequence(lit(0), lit(num_other_blocks - 1))).alias(other),
        *(
            col(name).alias(name) for name in vectors.columns
        ),  # Re-alias: both sides may come from the same table
    )


def _search_tile(
    k: int, exclude_own: bool, asking: pa.Table, offered: pa.Table
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(asking) and len(offered):
        queries = QuantisedBlock(asking)
        candidates = QuantisedBlock(offered)
        # Allow for duplicate ids so that the shortlist covers k distinct ids.
        shortlist_size = min(
            k + len(offered) - len(np.unique(candidates.ids)), len(offered)
        )
        for row, (lower_bounds, upper_bounds) in enumerate(
            queries.cosine_bounds(candidates)
        ):
            is_excluded = (candidates.ids == queries.ids[row]) & exclude_own
            lower_bounds[is_excluded] = -np.inf
            rescore_indices = np.flatnonzero(
                (
                    upper_bounds
                    >= np.partition(lower_bounds, -shortlist_size)[-shortlist_size]
                )
                & ~is_excluded
            )
            dot_products = (
                candidates.vectors[rescore_indices] * queries.vectors[row]
            ).sum(axis=1)
            scores = dot_products / (
                candidates.norms[rescore_indices] * queries.norms[row]
            )
            ids = candidates.ids[rescore_indices]
            shortlist = np.lexsort((ids, -scores))[:shortlist_size]
            top_k = shortlist[
                np.sort(np.unique(ids[shortlist], return_index=True)[1])[:k]
            ]
            results["query_id"] += [queries.ids[row]] * len(top_k)
            results["vec_id"] += ids[top_k].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(results, pa.schema(map(NEIGHBOUR_SCHEMA.field, results)))


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Select each query's top ``k`` pairs with a heap. Input must be sorted by ``query_id`` and ``vec_id``."""

    def iter_ranked_rows() -> Iterator[tuple]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        for query_id, query_pairs in groupby(pairs, itemgetter(0)):
            deduplicated = (
                (-max(map(itemgetter(2), candidate_pairs)), vec_id)
                for vec_id, candidate_pairs in groupby(query_pairs, itemgetter(1))
            )
            for rank, (neg_score, vec_id) in enumerate(
                heapq.nsmallest(k, deduplicated), 1
            ):
                yield query_id, rank, vec_id, -neg_score

    rows = iter_ranked_rows()
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*batch, strict=True))), schema=NEIGHBOUR_SCHEMA
        )

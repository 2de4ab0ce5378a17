"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, the mix uses those with the lowest relative
entropy to sampling every document once. The rates have the form ``min(max_copies, exp(tilt * size))``, where
``tilt`` is the Lagrange multiplier of the source's constraint, found by Newton's method on the convex dual.
Sources and their multipliers stay in DataFrames, so the number of sources is not limited by driver memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exp,
    inline,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from cratebook.llm.corpus import join_decisions
from cratebook.operators.joins import lookup_join
from cratebook.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate number of documents from one source whose sampling rates are rounded together.
DOCS_PER_ROUNDING_BUCKET = 256


@dataclass(frozen=True)
class MixConfig:
    """Settings for the size of the mix and the distribution of sampling rates within a source.

    ``budget`` is the size of the mix as a multiple of the corpus size. With ``length_power`` 1, entropy is
    measured per document, so long documents absorb most of a source's adjustment. With 0 it is measured per
    word, and all documents in a source get the same rate.
    """

    budget: float = 1.5
    max_copies: int = 2
    length_power: float = 1.0
    seed: int = 0
    tolerance: float = 1e-5
    max_iterations: int = 100

    def rate(self) -> Column:
        return least(exp(col("tilt") * self.leverage()), lit(float(self.max_copies)))

    def leverage(self) -> Column:
        return F.pow("size", self.length_power)


def _document_key() -> dict[str, Column]:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return {"doc_id": col("doc_id"), "source": col("source"), "size": word_count}


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given a ``weight`` per ``source``.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target``, the sampling ``rate`` and its rounded value ``copies``. Rows with the same id, source and size
    get the same number of copies and are counted in ``repeats``. A null source is treated as a regular source.
    If a source has several weights, the largest is used. Sources without a weight and null or blank texts get
    zero copies. The plan is deterministic.
    """
    doc_sizes = materialize(_compute_document_sizes(docs))
    return lookup_join(
        doc_sizes,
        _plan_distinct_documents(doc_sizes, weights, config),
        doc_sizes.columns,
        null_safe=True,
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select(*(expr.alias(name) for name, expr in _document_key().items()))


def _plan_distinct_documents(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("repeats"))
    )
    # Documents with the same source and size share a rate, so the solver only needs to scan this aggregate.
    size_groups = distinct_docs.groupBy("source", "size").agg(
        F.expr("sum(size * repeats) AS words"), count("*").alias("documents")
    )
    size_groups = materialize(size_groups)
    sources = size_groups.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        ceil(F.sum("documents") / DOCS_PER_ROUNDING_BUCKET).alias("lots"),
        try_divide(F.sum(col("words") * config.leverage()), F.sum("words")).alias(
            "mean_leverage"
        ),
    )
    weights = weights.groupBy("source").agg(
        F.expr("greatest(double(max(weight)), 0) AS weight")
    )
    weighted_sources = lookup_join(sources, weights, "source", null_safe=True)
    duals = _solve_dual(
        size_groups,
        _allocate_source_budgets(
            materialize(weighted_sources.fillna({"weight": 0.0})), config
        ),
        config,
    )
    doc_rates = lookup_join(distinct_docs, duals, "source", null_safe=True).select(
        *distinct_docs.columns,
        "source_size",
        "target",
        when((col("size") > 0) & (col("target") > 0), config.rate())
        .otherwise(0.0)
        .alias("rate"),
        xxhash64("source", pmod(xxhash64(lit(config.seed), "doc_id"), "lots")).alias(
            "lot"
        ),
    )
    sorted_rates = doc_rates.repartition("lot").sortWithinPartitions(
        "lot", desc("size"), F.hash("doc_id"), "doc_id"
    )
    return sorted_rates.mapInArrow(
        _round_sampling_rates,
        StructType([*doc_rates.schema, StructField("copies", IntegerType())]),
    ).drop("lot")


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows of ``docs``, each repeated by the number of copies computed by :func:`plan_mix`."""
    join_key = _document_key()
    copy_overrides = materialize(
        _plan_distinct_documents(_compute_document_sizes(docs), weights, config)
        .filter("copies != 1")
        .select(*join_key, "copies")
    )
    docs_with_copies = join_decisions(docs, copy_overrides, join_key, "left")
    return docs_with_copies.select(
        inline(array_repeat("document", coalesce("copies", lit(1))))
    )


def _allocate_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing by weight whatever exceeds a source's ``max_copies`` cap."""
    capacity = col("source_size") * float(config.max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        remaining_budget = F.sum("source_size") * config.budget - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(capacity, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _solve_dual(
    size_groups: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's Lagrange multiplier (``tilt``) using Newton's method.

    Each document has one source, so the Hessian is diagonal and each step is a single aggregation. The rate
    cap makes the gradient non-smooth, so a step that leaves the root's bracket falls back to bisection.
    """
    tilt, gradient, low, high = map(col, ("tilt", "gradient", "low", "high"))
    log_target_ratio = coalesce(log(try_divide("target", "source_size")), lit(0.0))
    max_tilt = lit(math.log(config.max_copies) + 1)
    is_capped = col("target") >= col("source_size") * config.max_copies
    duals = sources.select(
        "source",
        "source_size",
        "target",
        "lots",
        when(is_capped, max_tilt)
        .otherwise(log_target_ratio / col("mean_leverage"))
        .alias("tilt"),
        (least(log_target_ratio, lit(0.0)) - 1).alias("low"),
        max_tilt.alias("high"),
    )
    state_cols = duals.columns
    sampled_words = col("words") * config.rate()
    has_converged = (F.abs(gradient) <= col("target") * config.tolerance) | (
        col("target") == 0
    )
    newton_tilt = tilt - try_divide(gradient, col("hessian"))
    next_tilt = (
        when(has_converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(config.max_iterations):
        derivatives = (
            lookup_join(size_groups, duals, "source", null_safe=True)
            .groupBy(*state_cols)
            .agg(
                (F.sum(sampled_words) - col("target")).alias("gradient"),
                F.sum(
                    when(
                        config.rate() < config.max_copies,
                        sampled_words * config.leverage(),
                    )
                ).alias("hessian"),
            )
        )
        bracketed = derivatives.withColumns(
            {
                "low": when(gradient < 0, tilt).otherwise(low),
                "high": when(gradient > 0, tilt).otherwise(high),
            }
        )
        next_state = materialize(
            bracketed.withColumns({"tilt": next_tilt, "settled": has_converged})
        )
        duals = next_state.select(*state_cols)
        if not next_state.filter("NOT settled").count():
            return duals
    raise ArithmeticError(
        f"the mix did not settle in {config.max_iterations} iterations"
    )


def _round_sampling_rates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Round rates within each bucket, longest document first, carrying the error in words to shorter documents."""
    current_bucket, rounding_error = None, 0.0
    for batch in batches:
        copies = []
        for bucket, size, repeats, rate in zip(
            *batch.select(["lot", "size", "repeats", "rate"]).to_pydict().values()
        ):
            if bucket != current_bucket:
                current_bucket, rounding_error = bucket, 0.0
            word_count = size * repeats
            copies.append(
                math.ceil(rate)
                if rounding_error + rate % 1 * word_count >= word_count / 2
                else math.floor(rate)
            )
            rounding_error += (rate - copies[-1]) * word_count
        yield batch.append_column("copies", pa.array(copies, pa.int32()))

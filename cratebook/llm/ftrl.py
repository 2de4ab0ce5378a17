"""Sparse linear models trained by follow-the-regularised-leader with an elastic net (McMahan et al., 2013).

Examples are hash-partitioned into shards of bounded size. In each epoch, every shard trains from the
broadcast state and Spark averages the updates (McDonald et al., 2010). Hashes determine both the shard
assignment and the order within a shard, so task retries are deterministic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from cratebook.llm.corpus import broadcast_model

EXAMPLES_PER_BATCH = 64


class SparseRows(NamedTuple):
    """``count`` sparse feature vectors in coordinate (COO) format, with entries sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    amounts: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a weight matrix with one row per feature."""
        outputs = [
            np.bincount(self.rows, column[self.features] * self.amounts, self.count)
            for column in weights.T
        ]
        return np.stack(outputs, axis=1, dtype=float)

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the feature indices and values of each vector."""
        offsets = np.searchsorted(self.rows, np.arange(1, self.count))
        return zip(
            np.split(self.features, offsets),
            np.split(self.amounts, offsets),
            strict=True,
        )


class TrainingProblem(NamedTuple):
    """Model specification: a featurizer (``vectors``), an activation (``link``) and a trainable mask (``allowed``)."""

    vectors: Callable[[pa.RecordBatch], SparseRows]
    link: Callable[[np.ndarray], np.ndarray]
    allowed: np.ndarray


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL trainer with a per-weight step size of ``learning_rate / (smoothing + sqrt(sum of squared gradients))``."""

    learning_rate: float
    smoothing: float
    l1: float
    l2: float
    epochs: int = 2
    passes_per_epoch: int = 1
    shard_examples: int = 1_500

    def fit(self, examples: DataFrame, problem: TrainingProblem) -> np.ndarray:
        """Fit weights of shape ``(n_features, n_outputs)`` that predict the ``targets`` array column.

        ``examples`` must also contain ``doc_id`` and the featurizer's input columns, and is shuffled once.
        A null target contributes no gradient to the corresponding output.
        """
        n_shards = max(math.ceil(examples.count() / self.shard_examples), 1)
        state = np.zeros((2, *problem.allowed.shape))
        key = xxhash64("targets", "doc_id")
        sharded = examples.withColumns(
            {"turn": key, "shard": pmod(key, lit(n_shards))}
        ).repartition(n_shards, "shard")
        sharded.persist()
        for _ in range(self.epochs):
            model_bc = broadcast_model(examples.sparkSession, (problem, state))
            mean_delta = self._mean_change(sharded, n_shards, model_bc)
            state.flat[mean_delta["cell"].to_numpy()] += mean_delta["change"].to_numpy()
            model_bc.unpersist()
        sharded.unpersist()
        return self._weights(*state)

    def _mean_change(
        self, sharded: DataFrame, n_shards: int, model_bc: Broadcast
    ) -> pa.Table:
        def train_shard(shard: pa.Table) -> pa.Table:
            return self._learn(shard, *model_bc.value)

        deltas = sharded.groupBy("shard").applyInArrow(
            train_shard, "cell bigint, change double"
        )
        return (
            deltas.groupBy("cell")
            .agg((F.sum("change") / n_shards).alias("change"))
            .toArrow()
        )

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form L1- and L2-regularised weights from the FTRL accumulators."""
        curvature = (
            self.smoothing + np.sqrt(grad_sq_sum)
        ) / self.learning_rate + self.l2
        return (z.clip(-self.l1, self.l1) - z) / curvature

    def _learn(
        self, shard: pa.Table, problem: TrainingProblem, initial_state: np.ndarray
    ) -> pa.Table:
        z, grad_sq_sum = state = initial_state.copy()
        ordered = shard.sort_by("turn")
        batches = ordered.to_batches(EXAMPLES_PER_BATCH)
        vectors = (
            vector for batch in batches for vector in problem.vectors(batch).each()
        )
        examples = list(zip(vectors, ordered["targets"].to_numpy(), strict=True))
        for (features, values), targets in examples * self.passes_per_epoch:
            old_sq_sum = grad_sq_sum[features]
            weights = self._weights(z[features], old_sq_sum)
            error = np.where(
                np.isnan(targets), 0, problem.link(values @ weights) - targets
            )
            gradient = values[:, None] * error * problem.allowed[features]
            grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
            z[features] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
                / self.learning_rate
                * weights
            )
        delta = (state - initial_state).ravel()
        changed_indices = np.flatnonzero(delta)
        return pa.table({"cell": changed_indices, "change": delta[changed_indices]})

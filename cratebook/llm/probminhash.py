"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures (Ertl, 2020).

The probability Jaccard similarity of two weighted sets is the sum, over their common elements i, of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). With equal weights it reduces to the
standard Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratebook.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    lengths_to_offsets,
    mix64,
)

INFINITY_BITS = np.float64(np.inf).view(np.uint64)
# Each register stores an arrival time as a double, with its low bits replaced by those of the shingle hash.
SHINGLE_MASK = np.uint64((1 << 24) - 1)


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for a batch of texts, sorted within each text, with their occurrence counts."""

    sizes: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets from ``texts``, ignoring case and ASCII punctuation.

        A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
        """
        rows, shingles = TokenizedTexts(pc.utf8_lower(texts)).ngrams(shingle_words)
        for text_shingles in np.split(
            shingles, np.searchsorted(rows, np.arange(1, len(texts)))
        ):
            text_shingles.sort()
        is_new = np.ones(len(rows), bool)
        is_new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        run_starts = np.flatnonzero(is_new)
        return cls(
            np.bincount(rows[run_starts], minlength=len(texts)),
            shingles[run_starts],
            np.diff(run_starts, append=len(rows)),
        )

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def weights(self) -> np.ndarray:
        """Return sublinear term-frequency weights, so a line repeated in two texts cannot dominate their similarity."""
        return 1 + np.log(self.counts)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each text's weighted shingle set."""
        prefix_sums = np.cumsum(
            np.append(
                np.uint64(0), mix64(self.shingles + self.counts.astype(np.uint64))
            )
        )
        return np.diff(prefix_sums[lengths_to_offsets(self.sizes)]).view(np.int64)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute each text's ProbMinHash signature: the first shingle to arrive in each register.

        Two texts match in a register with probability equal to their similarity. Each shingle seeds a Poisson
        process whose rate is its weight and whose arrivals go to random registers. The process stops once it
        passes the latest time in its text's registers, since it can no longer update any of them.
        """
        min_arrivals = np.full((len(self.sizes), num_registers), INFINITY_BITS)
        rows = self.rows()
        shingles = self.shingles
        weights = self.weights()
        last_times, num_draws = np.zeros(len(rows)), 0
        while len(rows):
            draw_indices = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )
            random_bits = mix64(shingles + draw_indices[:, None] * GOLDEN_RATIO_64)
            times = (
                np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / -weights
            )
            times[0] += last_times
            if len(draw_indices) > 1:
                times = times.cumsum(axis=0)
            register_indices = rows * num_registers + (
                (random_bits & 0xFFFFFFFF) * num_registers >> 32
            ).view(np.int64)
            arrivals = times.view(np.uint64) & ~SHINGLE_MASK | shingles & SHINGLE_MASK
            np.minimum.at(
                min_arrivals.ravel(), register_indices.ravel(), arrivals.ravel()
            )
            active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[rows])
            rows = rows[active]
            shingles = shingles[active]
            weights = weights[active]
            last_times = times[-1][active]
            num_draws += len(draw_indices)
        return min_arrivals & SHINGLE_MASK

    def band_buckets(self, bands: int, band_registers: int) -> np.ndarray:
        """Return the LSH bucket for each text and band: a hash of the band index and its slice of the signature."""
        signatures = self.signatures(bands * band_registers).reshape(
            -1, bands, band_registers
        )
        buckets = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for register in range(band_registers):
            buckets = mix64(buckets + signatures[:, :, register])
        return buckets.view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard similarity of two distributions from their masses on shared elements."""
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Sorted by x / y, the max in the inner sum is the y term before an element and the x term from it onwards.
    x_mass = 1 - (np.cumsum(x) - x)
    y_mass = 1 - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_mass / x + y_mass / y)))


def similarity_bound(
    x_shared_mass: np.ndarray, y_shared_mass: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the similarity of two distributions, given their maximum mass on shared elements."""
    product = x_shared_mass * y_shared_mass
    return product / np.maximum(
        x_shared_mass + y_shared_mass - product, np.finfo(float).tiny
    )

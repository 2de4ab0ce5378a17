"""Vectorized word tokenization and hashing for a chunk of texts within a task."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Lookup tables from byte to class. A word is a run of bytes of the same class; class 0 marks delimiters.
ALPHANUMERIC_BYTE_CLASSES = bytes(
    byte > 0x7F or chr(byte).isalnum() for byte in range(256)
)
BYTE_CLASSES_WITH_PUNCTUATION = bytes(
    2 if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(ALPHANUMERIC_BYTE_CLASSES)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values whose output bits appear independent."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given ``lengths``, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 ``data`` split at ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class TokenizedTexts:
    """The words of ``texts`` in their original order, with ASCII letters lowercased.

    ``rows`` holds each word's text index, ``counts`` each text's word count and ``firsts`` the index of its first word.
    """

    def __init__(
        self, texts: pa.Array, byte_classes: bytes = ALPHANUMERIC_BYTE_CLASSES
    ):
        # Pad with spaces so that an eight-byte read from any word stays in bounds.
        self._bytes = b" ".join(
            [*texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).lower()
        self._kinds = np.frombuffer(self._bytes.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(np.diff(self._kinds, prepend=np.uint8(0)) != 0)
        word_runs = np.flatnonzero(self._kinds[boundaries] != 0)
        self._starts = boundaries[word_runs]
        self._lengths = boundaries[word_runs + 1] - self._starts
        row_offsets = np.searchsorted(
            self._starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        self.firsts = row_offsets[:-1]
        self.counts = np.diff(row_offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def strings(self) -> pa.Array:
        return to_string_array(
            np.frombuffer(self._bytes, np.uint8)[self._kinds != 0],
            lengths_to_offsets(self._lengths),
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to its first ``stem_bytes`` bytes if given."""
        lengths = np.minimum(self._lengths, stem_bytes) if stem_bytes else self._lengths
        hashes = self._block_hashes(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * expand_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            indices,
            self._block_hashes(
                self._starts[indices] + offsets, lengths[indices] - offsets
            ),
        )
        return hashes

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word n-gram. A text of 1 to ``n - 1`` words yields one n-gram."""
        positions = np.arange(len(self.rows)) + self.rows * (n - 1)
        padded = np.zeros(len(self.rows) + (len(self.counts) + 1) * (n - 1), np.uint64)
        padded[positions] = self.hashes()
        ngram_hashes = padded[: len(padded) - n + 1]
        for shift in range(1, n):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(ngram_hashes)]
            )
        ngram_starts = expand_ranges(
            self.firsts, np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        )
        return self.rows[ngram_starts], mix64(ngram_hashes[positions[ngram_starts]])

    def _block_hashes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes from each start offset, combined with the word's remaining length."""
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=1)[starts]
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

"""Encode chunks of texts to token ids with the ``tokenizers`` library.

Byte-level BPE never merges across pre-token boundaries, and words repeat throughout a corpus. Texts are
therefore split at guaranteed pre-token boundaries, and each distinct piece is encoded once. The ids are
identical to those from encoding each text whole, which is the fallback for all other tokenizer types.
"""

import json
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cratebook.llm.words import lengths_to_offsets, to_string_array

# Lead bytes of the multi-byte UTF-8 sequences that can encode whitespace.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_LENGTH = 32
PIECES_PER_CALL = 256


class Encoder:
    """Encodes texts with the tokenizer defined by ``tokenizer_json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._cuts_texts = _has_safe_split_boundaries(config)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        safe_punctuation = set(string.punctuation).difference(*added_tokens)
        self._kinds = bytes(
            2 if chr(byte) in safe_punctuation else bytes([byte]).isalnum()
            for byte in range(256)
        )
        ambiguous_bytes = {
            *UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in added_tokens),
        }
        self._opens_word = np.array(
            [byte > 0x20 and byte not in ambiguous_bytes for byte in range(256)]
        )
        self._known_pieces = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, eos_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by ``eos_id``."""
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_starts] = True
        boundaries = np.flatnonzero(
            self._borders(data, is_text_start) if self._cuts_texts else is_text_start
        )

        packed = self._packed_ids(
            to_string_array(np.frombuffer(data, np.uint8), boundaries)
        )
        starts = lengths_to_offsets(pc.binary_length(packed).to_numpy() // 4)[
            np.searchsorted(boundaries, text_starts)
        ]
        ids = np.insert(
            np.frombuffer(packed.buffers()[2] or b"", np.int32, starts[-1]),
            starts[1:],
            eos_id,
        )
        return pa.ListArray.from_arrays(
            (starts + np.arange(len(starts))).astype(np.int32), ids
        )

    def _borders(self, data: bytes, is_text_start: np.ndarray) -> np.ndarray:
        """Mark splits before a word's leading space, around its leading newline, and before trailing punctuation."""
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = is_text_start.copy()
        separators = np.flatnonzero(
            (byte_values[:-1] == ord(" ")) | (byte_values[:-1] == ord("\n"))
        )
        separators = separators[
            self._opens_word[byte_values[separators + 1]]
            & ~is_text_start[separators + 1]
        ]
        is_boundary[separators] = is_boundary[
            separators[byte_values[separators] == ord("\n")] + 1
        ] = True
        byte_classes = np.frombuffer(data.translate(self._kinds), np.uint8)
        is_boundary[1:-1] |= (byte_classes[:-1] == 1) & (byte_classes[1:] == 2)
        return is_boundary

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes, caching short pieces for later chunks until the cache is full."""
        distinct = pieces.dictionary_encode()
        dict_indices = pc.index_in(self._known_pieces, distinct.dictionary)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[dict_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dict_indices.is_valid()
        ).to_numpy()
        uncached = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(uncached)
        )

        batches = (
            uncached[i : i + PIECES_PER_CALL].to_pylist()
            for i in range(0, len(uncached), PIECES_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_each, batches)])
        if len(self._known_pieces) < MAX_CACHED_PIECES:
            seen = pa.concat_arrays([self._known_pieces, uncached])
            to_cache = np.flatnonzero(
                pc.binary_length(seen).to_numpy() <= MAX_CACHED_PIECE_LENGTH
            )[:MAX_CACHED_PIECES]
            self._known_pieces, self._known_ids = seen.take(to_cache), ids.take(
                to_cache
            )
        return ids.take(cache_indices[distinct.indices.to_numpy()])

    def _encode_each(self, pieces: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )


def _has_safe_split_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and no added token spans a split."""
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    has_spanning_token = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n")
        for token in config["added_tokens"]
    )
    return (
        is_plain
        and not has_spanning_token
        and not config["normalizer"]
        and not config["model"].get("dropout")
    )

"""License detection using templates compiled into word-level finite automata."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from cratebook.llm.corpus import map_texts
from cratebook.llm.license_templates import TEMPLATES
from cratebook.llm.words import TokenizedTexts, to_list_array

MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
VARIABLE_PATTERN = re.compile(r"var;(?:name=\w+;)?words=(\d+)-(\d+)")
# Symbols for wildcard and epsilon transitions. All other symbols are vocabulary ids.
ANY_WORD, NO_WORD = -2, -3
# Number of mandatory words at which a match scores 0.5.
EVEN_ODDS_WORDS = 4
MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "label": pa.string(),
        "mandatory_words": pa.int32(),
    }
)


class Automaton(NamedTuple):
    """NFA where ``edges[state]`` lists forward ``(symbol, next_state)`` transitions. The last state is accepting."""

    label: str
    edges: list[list[tuple[int, int]]]
    mandatory_words: int

    @classmethod
    def compile(
        cls, label: str, template: str, vocabulary: dict[str, int]
    ) -> "Automaton":
        """Compile ``template`` with one state per literal or wildcard word, adding new words to ``vocabulary``."""
        edges, optional_stack, n_mandatory = [], [], 0
        for index, part in enumerate(MARKUP_PATTERN.split(template)):
            if index % 2 == 0:
                for word in TokenizedTexts(pa.array([part])).strings().to_pylist():
                    edges.append(
                        [(vocabulary.setdefault(word, len(vocabulary)), len(edges) + 1)]
                    )
                    n_mandatory += not optional_stack
            elif part == "beginOptional":
                optional_stack.append(len(edges))
                edges.append([(NO_WORD, len(edges) + 1)])
            elif part == "endOptional" and optional_stack:
                edges[optional_stack.pop()].append((NO_WORD, len(edges)))
            elif variable_match := VARIABLE_PATTERN.fullmatch(part):
                min_words, max_words = map(int, variable_match.groups())
                skip_edges = [(NO_WORD, len(edges) + max_words)]
                for n_consumed in range(max_words):
                    edges.append(
                        [
                            (ANY_WORD, len(edges) + 1),
                            *(skip_edges if n_consumed >= min_words else []),
                        ]
                    )
            else:
                raise ValueError(f"template {label}: unexpected <<{part}>>")
        if optional_stack or not n_mandatory:
            raise ValueError(
                f"template {label} needs mandatory wording, and an end to each optional region"
            )
        return cls(label, edges, n_mandatory)

    def run(
        self, tokens: np.ndarray, text_ends: np.ndarray, vocab_positions: np.ndarray
    ) -> np.ndarray:
        """Return the start and stop of every match that is not contained in another match.

        All runs advance together, state by state, and none passes the ``text_ends`` entry of its start token.
        ``vocab_positions`` holds the positions of the in-vocabulary tokens.
        """
        starts = (
            np.arange(len(text_ends))
            if self._opens_with_any_word()
            else vocab_positions
        )
        runs_by_state = defaultdict(list, {0: [np.stack([starts, starts], axis=1)]})
        for state, edges in enumerate(self.edges):
            if not (incoming := runs_by_state.pop(state, None)):
                continue
            runs = (
                np.unique(np.concatenate(incoming), axis=0)
                if len(incoming) > 1
                else incoming[0]
            )
            for symbol, next_state in edges:
                next_runs = runs
                if symbol != NO_WORD:
                    matching = (
                        runs
                        if symbol == ANY_WORD
                        else runs[tokens[runs[:, 1]] == symbol]
                    )
                    next_runs = matching[matching[:, 1] < text_ends[matching[:, 0]]] + (
                        0,
                        1,
                    )
                if len(next_runs):
                    runs_by_state[next_state].append(next_runs)
        matches = np.concatenate(
            [np.empty((0, 2), np.int64), *runs_by_state[len(self.edges)]]
        )
        matches = matches[np.lexsort((-matches[:, 1], matches[:, 0]))]
        return matches[np.diff(np.maximum.accumulate(matches[:, 1]), prepend=0) > 0]

    def _opens_with_any_word(self, state: int = 0) -> bool:
        return any(
            symbol == ANY_WORD
            or (symbol == NO_WORD and self._opens_with_any_word(next_state))
            for symbol, next_state in self.edges[state]
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match each full ``text`` against ``(label, markup)`` templates, requiring all mandatory words in order.

    For every row of ``docs``, including duplicates, returns ``doc_id``, ``n_words``, the ``matches`` sorted by
    position (zero-based word offset ``start``, exclusive ``stop``, ``label``, ``mandatory_words``), their sorted
    distinct ``labels``, and a ``score`` that approaches 1 as the largest ``mandatory_words`` grows. Matches may
    overlap, but a match contained in a longer match of the same template is dropped. A null text is treated
    as empty, so it has no matches and scores 0. No shuffle is required.
    """
    vocabulary: dict[str, int] = {}
    automata = [
        Automaton.compile(label, template, vocabulary) for label, template in templates
    ]

    def scan_texts(texts: pa.Array) -> list:
        words = TokenizedTexts(texts)
        vocab_ids = pc.index_in(
            words.strings(), pa.array(list(vocabulary), pa.large_string())
        )
        tokens = np.append(vocab_ids.fill_null(-1).to_numpy(), -1)
        text_ends = (words.firsts + words.counts)[words.rows]
        vocab_positions = np.flatnonzero(tokens >= 0)
        matches = sorted(
            (start, stop, automaton.label, automaton.mandatory_words)
            for automaton in automata
            for start, stop in automaton.run(
                tokens, text_ends, vocab_positions
            ).tolist()
        )
        rows = words.rows[[match[0] for match in matches]]
        with_offsets = zip(matches, words.firsts[rows], strict=True)
        relative_matches = [
            (start - offset, stop - offset, *rest)
            for (start, stop, *rest), offset in with_offsets
        ]
        return [
            words.counts,
            to_list_array(rows, pa.array(relative_matches, MATCH_TYPE), len(texts)),
        ]

    schema = "n_words bigint, matches array<struct<start: bigint, stop: bigint, label: string, mandatory_words: int>>"
    max_mandatory = coalesce(array_max("matches.mandatory_words"), lit(0))
    return map_texts(docs, scan_texts, schema).withColumns(
        {
            "labels": distinct_labels(col("matches")),
            "score": max_mandatory / (max_mandatory + EVEN_ODDS_WORDS),
        }
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))

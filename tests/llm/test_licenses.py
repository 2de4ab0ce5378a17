import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratebook.llm.license_templates import MENTIONS
from cratebook.llm.licenses import Automaton, scan_licenses
from cratebook.llm.queries import document_licenses
from tests.llm.support import (
    create_df,
    plain_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

# Generates (template markup, equivalent regex) pairs. The regex treats each character as one word.
TEMPLATE_FRAGMENT_STRATEGY = st.recursive(
    st.sampled_from(
        [
            ("a ", "a"),
            ("b ", "b"),
            ("<<var;words=0-2>>", ".{0,2}"),
            ("<<var;words=1-3>>", ".{1,3}"),
        ]
    ),
    lambda inner: st.tuples(inner, inner).map(
        lambda pair: (pair[0][0] + pair[1][0], pair[0][1] + pair[1][1])
    )
    | inner.map(
        lambda fragment: (
            f"<<beginOptional>>{fragment[0]}<<endOptional>>",
            f"({fragment[1]})?",
        )
    ),
    max_leaves=4,
)


@settings(deadline=None, database=None)
@given(
    TEMPLATE_FRAGMENT_STRATEGY, TEMPLATE_FRAGMENT_STRATEGY, st.text("abc", max_size=12)
)
def test_automaton_matches_equivalent_regex(prefix, suffix, text):
    automaton = Automaton.compile("test", f"{prefix[0]}a {suffix[0]}", {"a": 0, "b": 1})
    tokens = np.array([*map("ab".find, text), -1])
    actual_spans = automaton.run(
        tokens, np.full(len(text), len(text)), np.flatnonzero(tokens >= 0)
    ).tolist()

    positions = range(len(text) + 1)
    regex_spans = [
        [i, j]
        for i in positions
        for j in positions
        if re.fullmatch(f"{prefix[1]}a{suffix[1]}", text[i:j])
    ]
    assert actual_spans == [
        [i, j]
        for i, j in regex_spans
        if sum(start <= i and j <= stop for start, stop in regex_spans) == 1
    ]


@pytest.mark.parametrize(
    "markup",
    ["", "a <<endOptional>>", "a <<beginOptional>> b", "<<var;words=1-2>>", "a <<b>>"],
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError, match="template test"):
        Automaton.compile("test", markup, {})


def test_required_wording_must_match_exactly_within_one_document(spark):
    grant = "Permission is hereby granted, {}, to any person obtaining a copy of this data set, to deal in the data"
    rows = [
        (1, grant.format("free of charge") + " without restriction"),
        (2, grant.format("for a fee") + " without restriction"),
        (3, "the MIT"),
        (4, "License"),
        (5, "x " * 200_000 + "mit_LICENSE"),
        (6, None),
        (None, ""),
        (8, "Licensed under CC BY-NC 4.0."),
        (8, "Licensed under CC BY-NC 4.0."),
    ]
    licenses_df = scan_licenses(
        with_conflicting_columns(create_df(spark, rows).coalesce(1))
    )
    matched = [(1, ["mit-grant"], [0], True), (5, ["mit"], [200_000], True)]
    matched += [(8, ["cc-by", "cc-by-nc-4.0"], [0, 2], True)] * 2
    unmatched = [(doc_id, [], [], False) for doc_id in (2, 3, 4, 6, None)]
    assert_rows_equal(
        licenses_df.selectExpr("doc_id", "labels", "matches.start", "score > 0"),
        matched + unmatched,
    )
    assert scan_licenses(create_df(spark, [])).isEmpty()


def test_license_mentions_match_brute_force(spark, corpus):
    def reference_scan(doc_id: int, text: str) -> tuple:
        words = plain_words(text)
        phrases = {label: plain_words(phrase) for label, phrase in MENTIONS}
        positions = range(len(words))
        hits = [
            (n, label)
            for label, phrase_words in phrases.items()
            for n in positions
            if words[n : n + len(phrase_words)] == phrase_words
        ]
        starts = [n for n, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        return (
            doc_id,
            len(words),
            len(hits),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    expected = [
        reference_scan(*row)
        for row in read_table_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        document_licenses(spark, corpus).drop("labels", "score"), expected
    )

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cratebook.llm.corpus import CHUNK_ROWS, iter_text_chunks
from cratebook.llm.words import TokenizedTexts
from tests.llm.support import plain_words

TEXTS_STRATEGY = st.lists(
    st.lists(
        st.sampled_from(["a", "B", "É", "7", " ", "\n", "_", "\0", "abcdefgh", "😀"])
    ).map("".join)
)


def is_one_to_one(values: list, hashes: list) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_match_reference_tokenizer_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [
        (row, word) for row, text in enumerate(texts) for word in plain_words(text)
    ]
    assert (
        list(zip(tokenized.rows, tokenized.strings().to_pylist(), strict=True))
        == expected
    )
    assert is_one_to_one([word for _, word in expected], tokenized.hashes().tolist())
    assert is_one_to_one(
        [word.encode()[:6] for _, word in expected], tokenized.hashes(6).tolist()
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_ngrams_do_not_cross_document_boundaries(texts, n):
    expected = [
        (row, tuple(words[start : start + n]))
        for row, words in enumerate(map(plain_words, texts))
        for start in range(max(len(words) - n + 1, bool(words)))
    ]
    rows, hashes = TokenizedTexts(pa.array(texts, pa.string())).ngrams(n)
    assert rows.tolist() == [row for row, _ in expected]
    assert is_one_to_one([ngram for _, ngram in expected], hashes.tolist())


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = ["x" * 40, "y" * 500, "z" * 60, "z" * 60, *[""] * 3000]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], 100)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or (len("".join(chunk)) <= 100 and len(chunk) <= CHUNK_ROWS)
        for chunk in chunks
    )

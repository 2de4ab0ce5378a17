import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratebook.llm.encoder import Encoder
from cratebook.llm.queries import END_ID, TOKENIZER_FILE, read_table, token_checksums
from cratebook.llm.token_store import StorageLayout, TokenStore
from tests.llm.support import create_df, read_table_rows, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.session import get_executed_plan
from tests.support.stored import list_data_files, is_ascending

FRAGMENTS = [
    *" \n\t\r.,!$|'s1é×😀\0\x1c\x7f\x85\xa0 　",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "<",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, END_ID] for encoding in encodings]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_tokenization(name):
    encoder = Encoder(Path(tokenizer_path(name)).read_text())
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS_STRATEGY)
    @example(["ends in blanks\n\n", "next"])
    def assert_matches_reference(texts: list[str]) -> None:
        assert encoder.encode(
            pa.array(texts), END_ID
        ).to_pylist() == reference_token_ids(reference_tokenizer, texts)

    assert_matches_reference()


def test_checksums_match_reference_token_stream(shuffling, corpus, tokenizer):
    doc_ids, texts = zip(
        *sorted(read_table_rows(corpus, "documents", "doc_id", "text")), strict=True
    )
    token_ids = reference_token_ids(tokenizer, texts)
    checksums = [
        zlib.crc32(struct.pack(f"<{len(doc_tokens)}I", *doc_tokens))
        for doc_tokens in token_ids
    ]
    starts = accumulate(map(len, token_ids[:-1]), initial=0)
    assert_rows_equal(
        token_checksums(shuffling, corpus),
        zip(doc_ids, starts, map(len, token_ids), checksums, strict=True),
    )


def test_stores_edge_case_rows_and_reads_arbitrary_spans(shuffling, tokenizer, out_dir):
    rows = [
        (None, "no id"),
        (-1, None),
        (2, ""),
        (3, "twice over"),
        (3, "twice over"),
        (4, "long text. " * 30_000),
    ]
    store = TokenStore(shuffling, f"file://{out_dir}")
    store.write(
        with_conflicting_columns(create_df(shuffling, rows[::-1])),
        tokenizer_path(),
        END_ID,
    )
    token_ids = reference_token_ids(tokenizer, [text for _, text in rows])
    starts = accumulate(map(len, token_ids[:-1]), initial=0)
    assert_rows_equal(
        store.read(),
        zip(
            [doc_id for doc_id, _ in rows],
            starts,
            map(len, token_ids),
            token_ids,
            strict=True,
        ),
    )
    for start, stop in [(1, 7), (9, 20), (10**9, 10**9 + 5)]:
        segments = sorted(collect_rows(store.read_span(start, stop), "start", "ids"))
        assert [token for _, segment in segments for token in segment] == sum(
            token_ids, []
        )[start:stop]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_encoded_and_indexed_for_selective_reads(
    shuffling, corpus, out_dir, encoding, stored_as
):
    store = TokenStore(shuffling, out_dir)
    layout = StorageLayout(encoding, row_group_bytes=100_000, page_rows=16)
    store.write(
        read_table(shuffling, corpus, "documents"), tokenizer_path(), END_ID, layout
    )
    shards = list_data_files(out_dir, "documents")
    footer = pq.read_metadata(shards[0])
    doc_id_column, *_, ids_column = map(
        footer.row_group(0).column, range(footer.num_columns)
    )

    assert (
        len(shards) > 1 and is_ascending(shards, "doc_id") and footer.num_row_groups > 1
    )
    assert (
        stored_as in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    plan = get_executed_plan(store.read().filter("doc_id = 7").select("n_tokens"))
    assert "EqualTo(doc_id,7)" in plan and "ids#" not in plan


def test_empty_input_writes_empty_store(spark, out_dir):
    store = TokenStore(spark, out_dir)
    store.write(create_df(spark, []), tokenizer_path(), END_ID)
    assert store.read().isEmpty()

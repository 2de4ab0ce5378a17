"""Tests for reply tree branch selection and chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

import pytest

from cratebook.llm import corpus as corpus_passes
from cratebook.llm.chat import MAX_TURNS_PER_PART, ChatTemplate, format_chats
from cratebook.llm.queries import chat_checksums
from cratebook.llm.reply_trees import (
    select_best_branches,
    select_branches_by_size,
    turns_to_messages,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.session import get_executed_plan

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("branches", [2, None])
def test_best_branches_match_brute_force_traversal(shuffling, branches):
    rng, messages, expected = random.Random(1), [], []
    for conv_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (16, 1), (17, 1), (40, 3), (60, 60)]
    ):
        parents = [
            None,
            *(rng.randrange(max(n - max_parent_offset, 0), n) for n in range(1, size)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        messages += [
            (conv_id, n, parent, "user", f"m{n}", scores[n])
            for n, parent in enumerate(parents)
        ]
        paths = [[0]]
        for n in range(1, size):
            paths.append([*paths[parents[n]], n])
        leaf_paths = [
            (sum(scores[n] for n in path) / len(path), path)
            for path in paths
            if path[-1] not in parents
        ]
        leaf_paths.sort(key=lambda scored: (-scored[0], -len(scored[1]), scored[1][-1]))
        for branch, (score, path) in enumerate(leaf_paths[:branches], 1):
            expected += [
                (conv_id, branch, score, turn, "user", f"m{n}")
                for turn, n in enumerate(path)
            ]
    assert_rows_equal(
        select_best_branches(create_df(shuffling, messages, MESSAGES_SCHEMA), branches),
        expected,
    )


@pytest.mark.parametrize("branches", [2, None])
def test_large_and_small_trees_produce_same_branches(spark, branches):
    tree = [
        (1, None, None, None, None),
        (2, 1, "a", "worse", 1.0),
        (2, 1, "a", "better", 4.0),
        (3, 1, "b", "", 2.0),
    ]
    messages = [(1, *message) for message in tree] + [
        (2, *message) for message in [*tree, tree[0]]
    ]
    turns = [
        (1, 2.0, 0, None, None),
        (1, 2.0, 1, "a", "better"),
        (2, 1.0, 0, None, None),
        (2, 1.0, 1, "b", ""),
    ]
    small_df, large_df = select_branches_by_size(
        create_df(spark, messages, MESSAGES_SCHEMA),
        branches,
        gathered_messages=len(tree),
    )
    assert_rows_equal(small_df, [(1, *turn) for turn in turns])
    assert_rows_equal(large_df, [(2, *turn) for turn in turns])


def test_small_conversation_texts_are_shuffled_once(spark):
    messages = create_df(
        spark,
        [(conv_id, 0, None, "user", "hello", 0.0) for conv_id in range(20)],
        MESSAGES_SCHEMA,
    )
    plan = get_executed_plan(format_chats(messages).filter("NOT large"))
    plan_above_union, _, _ = plan.partition("Union")
    assert re.findall(r"Exchange (\w+\(\w+)#\w+, \d+\)", plan_above_union) == [
        "hashpartitioning(conv_id"
    ]
    assert plan_above_union.count("Exchange") == 1


def test_treats_orphans_as_roots_and_drops_duplicates_and_cycles(spark):
    orphaned = [
        (1, 1, 99, None, None, None),
        (1, 2, 1, "a", "worse", 1.0),
        *[(1, 2, 1, "a", "better", 3.0)] * 2,
    ]
    cyclic = [
        (2, n, parent, "a", "x", 0.0)
        for n, parent in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
    ]
    null_keys = [(None, 1, None, "a", "x", 0.0), (3, None, None, "a", "x", 0.0)]
    paths = select_best_branches(
        with_conflicting_columns(
            create_df(spark, orphaned + cyclic + null_keys, MESSAGES_SCHEMA)
        )
    )
    assert_rows_equal(
        paths, [(1, 1, 1.5, 0, None, None), (1, 1, 1.5, 1, "a", "better")]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", "\n")]
)
def test_formatting_round_trips_and_loss_mask_covers_only_assistant_turns(
    spark, template
):
    rng = random.Random(2)
    fragments = [
        *"\\0123#: \n😀",
        "</turn",
        template.opening,
        template.closing,
        template.separator,
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(150)
    ]
    rows = [
        (conv_id, n, n - 1, *turn, 0.0)
        for conv_id, turns in enumerate(chats)
        for n, turn in enumerate(turns)
    ]
    parts = format_chats(
        create_df(spark, rows, MESSAGES_SCHEMA), template, part_turns=3
    ).collect()
    assert len(parts) == 2 * len(chats)
    for part in parts:
        turns = chats[part.conv_id][3 * part.part :][:3]
        loss_texts = [
            template.unescape(part.formatted[start:stop])
            for start, stop in part.loss_spans
        ]
        assert template.parse(part.formatted) == turns
        assert part.formatted.count(template.opening) == part.n_turns == len(turns)
        assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_flat_log_preserves_all_rows_in_turn_order(spark):
    long_text = "é" * 300_000
    ordered = [
        (0, "user", None),
        (5, None, "?"),
        (5, "assistant", "\\"),
        (5, "assistant", "\\"),
        (None, "user", long_text),
    ]
    log = create_df(
        spark,
        [*((1, *turn) for turn in reversed(ordered)), (2, 0, "user", "")],
        TURNS_SCHEMA,
    )
    expected_first = (
        1,
        5,
        sha256(f"user\n\n\n?\nassistant\n\\\nassistant\n\\\nuser\n{long_text}\n"),
        2,
        sha256("\\\\"),
    )
    expected_second = (2, 1, sha256("user\n\n"), 0, sha256(""))
    assert_rows_equal(
        chat_checksums(with_conflicting_columns(log)).drop("formatted_chars"),
        [expected_first, expected_second],
    )


@pytest.mark.parametrize("max_broadcast_rows", [100, 0], ids=["broadcast", "shuffled"])
def test_turns_link_to_previous_turn_regardless_of_numbering(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus_passes, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    numberings = [
        [0, 1, 2],
        [-4, -3, -2],
        [0, 2, 9],
        [0, 0, 2],
        [0, 1, None],
        [None] * 3,
        [-(2**63), 0, 2**63 - 1],
    ]
    log = [
        (conv_id, turn, "user", text)
        for conv_id, turns in enumerate(numberings)
        for turn, text in zip(turns, "abc")
    ]
    messages = turns_to_messages(create_df(spark, log[::-1], TURNS_SCHEMA)).collect()
    text_by_id = {(row.conv_id, row.message_id): row.text for row in messages}
    replies = [
        (row.conv_id, row.text, text_by_id.get((row.conv_id, row.parent_id)))
        for row in messages
    ]
    assert sorted(replies) == [
        (conv_id, text, {"b": "a", "c": "b"}.get(text)) for conv_id, _, _, text in log
    ]


def test_skewed_conversation_is_formatted_in_parts_and_reassembled(shuffling):
    texts = [str(turn) for turn in range(2 * MAX_TURNS_PER_PART + 1)]
    log = [(1, turn, "assistant", text) for turn, text in enumerate(texts)] + [
        (2, 0, "assistant", "short")
    ]
    checksums = chat_checksums(create_df(shuffling, log, TURNS_SCHEMA)).select(
        "conv_id", "n_turns", "loss_sha256"
    )
    assert_rows_equal(
        checksums, [(1, len(texts), sha256("".join(texts))), (2, 1, sha256("short"))]
    )


def test_empty_log_returns_no_conversations(spark):
    assert chat_checksums(create_df(spark, [], TURNS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("closing", ["", "##", "\\n", "<h1>"])
def test_template_rejects_ambiguous_delimiters(closing):
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate(closing=closing)

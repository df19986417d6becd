"""Tests for chat formatting and reply-tree branch selection. All chat turns in this file are synthetic."""

import math
import random

import pytest

from kinfold.llm import reply_trees
from kinfold.llm.chat import (
    format_conversations,
    format_reply_trees,
    parse_turns,
    extract_loss_texts,
)
from kinfold.llm.reply_trees import select_best_branches
from tests.helpers import measured, rows, table
from tests.llm.helpers import get_executed_plan, with_clashing_columns


def message_table(messages, id_type="bigint"):
    schema = f"tree_id bigint, message_id {id_type}, parent_id {id_type}, role string, text string, score double"
    return table(messages, schema)


def turn_table(turns):
    return table(turns, "conv_id bigint, turn bigint, role string, text string")


def expected_branches(messages, max_branches):
    result = []
    for tree_id in {message[0] for message in messages}:
        messages_by_id = {
            message[1]: message for message in messages if message[0] == tree_id
        }
        branches = []
        for leaf in set(messages_by_id) - {
            message[2] for message in messages_by_id.values()
        }:
            path = [messages_by_id[leaf]]
            while path[0][2] in messages_by_id:
                path.insert(0, messages_by_id[path[0][2]])
            branches.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (score, _, leaf, path) in enumerate(
            sorted(branches)[:max_branches], 1
        ):
            result += [
                (tree_id, rank, leaf, -score, position, *message[3:5])
                for position, message in enumerate(path)
            ]
    return sorted(result)


@pytest.mark.parametrize(("max_branches", "broadcast_bytes"), [(1, "10m"), (3, "-1")])
def test_best_branches_match_brute_force(
    spark, configure, max_branches, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(max_branches)
    messages = [
        (
            tree_id,
            n,
            rng.randint(max(0, n - lookback), n - 1) if n else None,
            "user",
            f"m{n}",
            float(rng.randint(0, 2)),
        )
        for tree_id, (size, lookback) in enumerate(
            [(1, 1), (2, 1), (16, 1), (17, 1), (30, 3), (60, 60)]
        )
        for n in range(size)
    ]
    result_df = select_best_branches(
        with_clashing_columns(message_table(messages), "above", "rank", "position"),
        max_branches,
    )
    assert rows(result_df) == expected_branches(messages, max_branches)


def test_handles_nulls_duplicates_missing_parents_and_cycles(spark):
    messages = [
        (1, "a", "gone", None, None, None),
        (1, "b", "a", "assistant", "second", math.nan),
        (1, "b", "a", "assistant", "first", 0.0),
        (1, "b", "a", "assistant", "first", 0.0),
        (1, None, "b", "user", "no id", 9.0),
        (None, "a", None, "user", "no tree", 9.0),
        (2, "x", "y", "user", "cycle", 9.0),
        (2, "y", "x", "user", "cycle", 9.0),
        (2, "z", "y", "user", "below the cycle", 9.0),
        (2, "own", "own", "user", "its own parent", 9.0),
        (2, "root", None, "user", "alone", -1.0),
    ]
    duplicates_df = message_table(messages, "string").filter("message_id = 'b'")
    min_hash_text = duplicates_df.selectExpr(
        "min_by(text, xxhash64(length(role), role, text))"
    ).first()[0]
    assert rows(select_best_branches(message_table(messages, "string"), 5)) == [
        (1, 1, "b", 0.0, 0, "", ""),
        (1, 1, "b", 0.0, 1, "assistant", min_hash_text),
        (2, 1, "root", -1.0, 0, "user", "alone"),
    ]


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns = [
        (1, None, "assistant", None),
        (1, 7, "assistant", "<|im_end|>"),
        (1, 3, "user", "😀"),
        (1, 3, "user", "😀"),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(turn_table(turns), "message_id", "score", "n_bytes")
    )
    [(text, spans)] = rows(formatted_df.select("text", "loss_spans"))
    assert text == (
        "<|im_start|>user\n😀<|im_end|>\n" * 2
        + "<|im_start|>assistant\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [text[start:end] for start, end in spans] == ["<\\|im_end|>", ""]
    assert "Python" not in get_executed_plan(formatted_df)


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "\ufeff",
        "😀",
        "assistant",
        "",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = {
        n: [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for n in range(300)
    }
    chats[-1] = [("assistant", "<|é" * 200_000)]
    turns_df = turn_table(
        [
            (n, position, *turn)
            for n, chat in chats.items()
            for position, turn in enumerate(chat)
        ]
    )
    parsed_df = format_conversations(turns_df).select(
        "tree_id", parse_turns("text"), extract_loss_texts("text", "loss_spans")
    )
    assert rows(parsed_df) == [
        (n, chat, [text for role, text in chat if role == "assistant"])
        for n, chat in sorted(chats.items())
    ]


def test_long_conversation_preserves_turn_order_with_single_shuffle(spark):
    chats = {
        1: [
            ("assistant" if n % 2 else "user", f"turn {n % 1000}") for n in range(3000)
        ],
        2: [("user", "hi")],
    }
    turns = [
        (n, position, *turn)
        for n, chat in chats.items()
        for position, turn in enumerate(chat)
    ]
    random.Random(0).shuffle(turns)
    formatted_df = format_conversations(
        turn_table([*turns, (None, 0, "user", "no conversation")])
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert rows(formatted_df.select("tree_id", parse_turns("text"))) == sorted(
        chats.items()
    )


def test_large_tree_shuffles_only_selected_messages(spark, monkeypatch):
    monkeypatch.setattr(reply_trees, "MAX_GATHERED_BYTES", 10_000)
    replies = [
        (1, n, 0, "assistant", f"reply {n % 50}", float(n)) for n in range(1, 20_000)
    ]
    messages = [
        (1, 0, None, "user", "question", 0.0),
        *replies,
        (2, 0, None, "user", "alone", 0.0),
    ]
    formatted_df = format_reply_trees(message_table(messages), max_branches=2)
    with measured(spark) as metrics:
        assert rows(formatted_df.select("tree_id", "rank", parse_turns("text"))) == [
            (1, 1, [("user", "question"), ("assistant", "reply 49")]),
            (1, 2, [("user", "question"), ("assistant", "reply 48")]),
            (2, 1, [("user", "alone")]),
        ]
    assert metrics["shuffled"] < len(messages) / 4

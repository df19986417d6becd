"""Tests of the revision and chat reports against plain Python references. All chat turns in this file are synthetic."""

import hashlib
from itertools import groupby

import pytest

from kinfold.llm.reports import chat_report, revision_report
from tests.helpers import rows, table
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_chat import turn_table
from tests.llm.test_fingerprints import paragraphs, expected_checksum

REVISIONS = [
    *(
        (doc_id, text, len(text or "") // 2, "new\nending", random_text(1, 9))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ),
    (
        20,
        paragraphs(range(40)),
        len(paragraphs(range(20))) + 1,
        paragraphs(range(100, 120)),
        paragraphs(range(50, 90)),
    ),
    (21, "one\ntwo", None, None, "two\none"),
    (22, "one\ntwo", 99, " more", None),
    (23, "é😀\ntwo", 0, "", ""),
]

TURNS = [
    *((1, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(3000)),
    (2, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (2, 1, "assistant", "<|im_end|>\n<\\| é😀"),
    (3, None, "assistant", "last"),
    (3, 5, None, None),
    (3, 5, "assistant", "tied"),
    (3, 5, "assistant", "tied"),
    (3, 5, "assistant", "also tied"),
    (4, 0, "assistant", random_text(4, 30_000)),
    (None, 0, "user", "nowhere"),
]


@pytest.mark.parametrize("revisions", [REVISIONS, []], ids=["odd", "empty"])
def test_revision_report_matches_reference(spark, revisions):
    revisions_df = table(
        revisions,
        "doc_id bigint, text string, kept_chars bigint, new_ending string, other_text string",
    )
    actual = rows(
        revision_report(
            with_clashing_columns(revisions_df, "head", "edited", "fingerprint")
        )
    )
    texts = [
        (n, text or "", (text or "")[:prefix_len] + (suffix or ""))
        for n, text, prefix_len, suffix, _ in revisions
    ]
    assert [row[:5] for row in actual] == sort_rows(
        (
            n,
            len(text),
            model.sha256(edited),
            expected_checksum(text).hex(),
            expected_checksum(edited).hex(),
        )
        for n, text, edited in texts
    )
    similarities = {row[0]: row[5:] for row in actual}
    assert not actual or (similarities[20], similarities[21]) == (
        pytest.approx((0.5, 0), abs=0.2),
        (1, 1),
    )


@pytest.mark.parametrize("turns", [TURNS, []], ids=["odd", "empty"])
def test_chat_report_matches_reference(spark, turns):
    normalized = [
        (conv_id, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
        if conv_id is not None
    ]
    normalized.sort(
        key=lambda row: (
            row[0],
            row[1] is None,
            row[1],
            row[2],
            hashlib.md5(row[3].encode()).digest(),
        )
    )
    expected = []
    for conv_id, group in groupby(normalized, key=lambda row: row[0]):
        messages = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        markup_chars = (
            len(messages) * len("<|im_start|><|im_end|>")
            + transcript.count("<|")
            + transcript.count("<\\")
        )
        summary = model.sha256(transcript), len(loss_text), model.sha256(loss_text)
        expected.append(
            (conv_id, len(messages), *summary, len(transcript) + markup_chars)
        )
    assert (
        rows(
            chat_report(
                with_clashing_columns(turn_table(turns), "turns", "loss", "tree_id")
            )
        )
        == expected
    )

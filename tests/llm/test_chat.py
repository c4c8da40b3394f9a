"""Tests for conversation formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridlake.llm.chat import (
    digest_conversations,
    format_conversations,
    build_instruct_template,
)
from tests.comparison import assert_scalable
from tests.rows import frame, records, tuples

TURN = "conv_id long, turn long, role string, text string"

# Listed in the expected output order.
EDGE_CASE_TURNS = [
    (None, 0, "user", "whose?"),
    (1, -3, "system", "be brief"),
    (1, 0, None, None),
    *[(1, 0, "assistant", "again")] * 3,
    (1, 0, "user", ""),
    (1, 5, "assistant", "😀\\</s>" * 30_000),
    (1, None, "user", "last"),
]


def reference_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id in dict.fromkeys(row[0] for row in rows):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        digests.append((conv_id, len(turns), hashes[0], len(loss_text), hashes[1]))
    return digests


def test_formats_conversation_as_single_text_with_loss_spans(spark):
    turns_df = frame(spark, TURN, [(4, 1, "assistant", "😀</s>"), (4, 0, "user", "hi")])
    assert records(format_conversations(turns_df, build_instruct_template())) == [
        {
            "conv_id": 4,
            "first_turn": 0,
            "n_turns": 2,
            "total_turns": 2,
            "text": "<s>[INST]hi[/INST][REPLY]😀<\\/s></s>",
            "loss_spans": [{"start": 25, "end": 31}],
        }
    ]


@pytest.mark.parametrize("turns_per_part", [1_024, 2])
def test_edge_case_turns_round_trip_for_any_part_size(spark, turns_per_part):
    conflicting_cols = dict.fromkeys(
        ["block", "place", "messages", "n_turns", "count"], F.lit("mine")
    )
    turns_df = (
        frame(spark, TURN, EDGE_CASE_TURNS[::-1])
        .withColumns(conflicting_cols)
        .repartition(3)
    )
    parts_df = format_conversations(turns_df, build_instruct_template(), turns_per_part)

    part_rows = tuples(parts_df.filter("conv_id = 1"), "first_turn", "n_turns", "text")
    expected_text, _ = build_instruct_template().render(
        [(row[2] or "", row[3] or "") for row in EDGE_CASE_TURNS[1:]]
    )
    assert "".join(text for *_, text in part_rows) == expected_text
    assert max(n_turns for _, n_turns, _ in part_rows) <= turns_per_part

    digests = tuples(digest_conversations(parts_df))
    assert [row[:-1] for row in digests] == reference_digests(EDGE_CASE_TURNS)
    assert digests[1][-1] == len(expected_text)
    assert_scalable(parts_df)


def test_empty_input_returns_no_rows(spark):
    parts_df = format_conversations(frame(spark, TURN, []), build_instruct_template())
    assert tuples(parts_df) == tuples(digest_conversations(parts_df)) == []

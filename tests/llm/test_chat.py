"""All conversations here are made up for the tests."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, override_size_thresholds
from tieout.llm.chat import ChatTemplate, format_chats, parse_turns
from tieout.llm.queries import compute_chat_digests

BRACKET_TEMPLATE = ChatTemplate("<s>", "[INST]", "[SEP]", "</s>")


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


def generate_adversarial_turns(
    template: ChatTemplate, num_conversations: int, num_turns: int
) -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *template.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "<|",
        "|>",
        "<\\/s>",
        "$1",
        "\n",
        "😀",
        "end",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", f"tool{template.body}"]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randint(0, 6))),
        )
        for conv_id in range(num_conversations)
        for turn in range(num_turns)
    ]


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    digests = []
    for conv_id, group in groupby(rows, lambda row: row[0]):
        conv_turns = [(role or "", text or "") for _, _, role, text in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(conv_turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def test_merges_same_role_turns_and_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "😀?"),
        (1, 2, "assistant", "Yes."),
        (1, 7, "user", None),
    ]
    formatted_df = format_chats(turns(spark, rows))
    assert_no_python_udfs(formatted_df)
    [chat] = formatted_df.collect()
    assert chat.text == (
        "<|start|>user<|message|>😀?<|end|>"
        "<|start|>assistant<|message|>Yes.<|next|><\\/s><|end|>"
        "<|start|>user<|message|><|end|>"
    )
    assert (chat.part, chat.n_messages) == (0, 3)
    assert [chat.text[start:end] for start, end in chat.loss_spans] == [
        "Yes.",
        "<\\/s>",
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_control_strings_are_escaped_and_round_trip(spark, template):
    rows = generate_adversarial_turns(template, 60, 6)
    formatted_df = format_chats(turns(spark, rows), template)
    assert to_multiset(
        compute_chat_digests(formatted_df, template).drop("formatted_chars")
    ) == to_multiset(compute_expected_digests(rows))
    for chat in formatted_df.collect():
        expected = [
            chat.n_messages,
            chat.n_messages,
            6 - chat.n_messages,
            chat.n_messages,
        ]
        assert list(map(chat.text.count, template.controls)) == expected + [0] * (
            len(template.controls) - 4
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, "system", "first"),
        (1, 0, None, None),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", ""),
        (2, 0, "assistant", generate_text(0, 100_000)),
        (None, 0, "user", "lost"),
        (None, 1, "assistant", ""),
    ]
    assert to_multiset(
        compute_chat_digests(format_chats(turns(spark, rows[::-1]))).drop(
            "formatted_chars"
        )
    ) == to_multiset(compute_expected_digests(rows))
    assert format_chats(turns(spark, [])).count() == 0


def test_splits_large_conversation_into_bounded_parts(spark):
    rows = generate_adversarial_turns(ChatTemplate(), 1, 3000)
    with override_size_thresholds(spark, 200):
        formatted_df = format_chats(turns(spark, rows), part_chars=2000)
        parts = formatted_df.select(
            "part", parse_turns(col("text")).alias("turns")
        ).collect()
    assert sorted(part.part for part in parts) == list(range(len(parts)))
    assert max(len(part.turns) for part in parts) < 150
    assert [tuple(turn) for part in sorted(parts) for turn in part.turns] == [
        row[2:] for row in rows
    ]


def test_rejects_ambiguous_markers():
    for markers in (
        ("<a", "<ab", "<c", "<d"),
        ("<a<", "<b", "<c", "<d"),
        ("<a", "<a", "<c", "<d"),
    ):
        with pytest.raises(ValueError):
            ChatTemplate(*markers)

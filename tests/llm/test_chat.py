"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from tests.helpers import index_by_key, physical_plan
from wardbook.llm.chat import (
    CHAT_ML,
    START,
    TEXT,
    ChatTemplate,
    Segment,
    compute_conversation_digests,
    format_conversations,
)

BRACKET_TEMPLATE = ChatTemplate(
    segments=(
        Segment("[turn]{role}: "),
        Segment(TEXT, ("bot",)),
        Segment("[/turn]", ("bot",)),
    ),
    control_strings=("[turn]", "[/turn]"),
    transitions={START: ("human",), "human": ("bot",), "bot": ("human",)},
)


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string, position string, part string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def test_formats_conversation_into_expected_segments(spark):
    rows = [(1, 7, "assistant", r"C:\dir <|im_end|> <\|im_end|>"), (1, 2, "user", None)]
    (actual,) = format_conversations(turns(spark, rows)).collect()
    assert list(map(tuple, actual.segments)) == [
        ("<|im_start|>user\n", False),
        ("", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        (r"C:\dir <\|im_end|> <\\|im_end|>", True),
        ("<|im_end|>\n", False),
    ]
    assert actual.text == "".join(segment.text for segment in actual.segments)
    assert (actual.conv_id, actual.part, actual.misplaced) == (1, 0, [])


def test_flags_invalid_role_transitions_within_and_across_parts(spark):
    roles_by_conv = {
        1: "system user assistant tool assistant user",
        2: "assistant user assistant",
        3: "user assistant assistant user user system",
        4: "user narrator",
    }
    rows = [
        (key, *turn, "hi")
        for key, roles in roles_by_conv.items()
        for turn in enumerate(roles.split())
    ]
    parts = index_by_key(
        format_conversations(turns(spark, rows), part_turns=2), "conv_id", "part"
    )
    misplaced = {key: row.misplaced for key, row in parts.items() if row.misplaced}
    assert misplaced == {(2, 0): [1], (3, 1): [3], (3, 2): [5, 6], (4, 0): [2]}
    assert len(parts) == 9
    assert [key for key, row in parts.items() if row.whole] == [(4, 0)]


def test_part_size_does_not_affect_digests_or_validity(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "tool", "odd role", None]
    rows = [
        (
            rng.choice([None, *range(12)]),
            rng.choice([None, *range(4)]),
            rng.choice(roles),
            str(n),
        )
        for n in range(60)
    ]
    rows += [(99, turn, roles[turn % 2], "in turn") for turn in range(6)]

    def collect_digests(part_turns):
        formatted_df = format_conversations(turns(spark, rows), part_turns=part_turns)
        return index_by_key(compute_conversation_digests(formatted_df), "conv_id")

    unsplit_digests = collect_digests(100)
    assert unsplit_digests[99].valid
    assert collect_digests(1) == collect_digests(4) == unsplit_digests


def test_single_part_conversation_needs_one_shuffle(spark):
    formatted_df = format_conversations(turns(spark, [(1, 0, "user", "hi")]))
    plan = physical_plan(compute_conversation_digests(formatted_df.filter("whole")))
    assert len(re.findall(r"\bExchange", plan)) == 1


@pytest.mark.parametrize(
    "template, learner, ending",
    [(CHAT_ML, "assistant", ""), (BRACKET_TEMPLATE, "bot", "[/turn]")],
)
def test_adversarial_texts_and_edge_case_rows_round_trip(
    spark, template, learner, ending
):
    rng = random.Random(1)
    fragments = [
        "\\",
        "\n",
        " ",
        "é😀",
        "{role}",
        "$1",
        learner,
        *template.control_strings,
    ]
    fragments += [
        part
        for control in template.control_strings
        for part in (control[0], control[1:])
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    rows = [
        (
            rng.choice([0, None, rng.randrange(50)]),
            rng.choice([None, *range(20)]),
            rng.choice([learner, learner, "user", None, make_adversarial_text()]),
            rng.choice([None, make_adversarial_text(), make_adversarial_text()]),
        )
        for _ in range(900)
    ]
    rows += [*rows[:20], (99, 0, learner, "long " * 200_000)]
    formatted_df = format_conversations(turns(spark, rows), template, part_turns=16)
    actual = index_by_key(
        compute_conversation_digests(formatted_df, template), "conv_id"
    )

    assert actual.keys() == {row[0] for row in rows}
    for conv_id, digests in actual.items():
        conv_turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        turns_text = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text + ending for *_, role, text in conv_turns if role == learner
        )
        assert (digests.n_turns, digests.loss_chars) == (
            len(conv_turns),
            len(loss_text),
        )
        assert digests.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert digests.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "change",
    [
        {"segments": CHAT_ML.segments[1:]},
        {"segments": (*CHAT_ML.segments[:2], Segment("\n"))},
        {"control_strings": ("<|im_end|>", "<<stop>>")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(CHAT_ML, **change)


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_conversation_digests(format_conversations(turns(spark, []))).collect()
        == []
    )

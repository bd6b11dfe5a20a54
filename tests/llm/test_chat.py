"""Tests for chat formatting and parsing. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from playatlas.llm.chat import (
    audit_conversations,
    format_conversations,
    parse_formatted_conversations,
)
from playatlas.llm.chat_template import (
    ALTERNATING_TURN_ORDER,
    INSTRUCT_TEMPLATE,
    RoleStyle,
    ChatTemplate,
)
from tests.llm.support import EDGE_CASE_TEXTS

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def conversations(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.selectExpr(
        "*", "'extra' AS position", "'extra' AS state", "'extra' AS stretch"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_on_assistant_text_only(spark):
    rows = [
        (1, 30, "assistant", "Bye </s>"),
        (1, 10, "system", "Be brief."),
        (1, 20, "user", "a < b[0] \\"),
    ]
    (formatted,) = format_conversations(conversations(spark, rows)).collect()
    assert (
        formatted.text
        == "[SYS] Be brief. [/SYS]\n[INST] a < b[0] \\ [/INST]\n<s>Bye <\\/s></s>\n"
    )
    assert [segment.text for segment in formatted.segments if segment.loss] == [
        "Bye <\\/s>"
    ]
    assert (
        " ".join(formatted.asDict())
        == "conv_id first_turn n_turns out_of_order may_end segments text"
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_flags_out_of_order_turns(spark, turns_per_part):
    cases = {
        "suaua": [],
        "uattau": [],
        "aua": [0],
        "uuaa": [1, 3],
        "uasua": [2],
        "u?a": [1, 2],
        "sa": [1],
    }
    rows = [
        (conv_id, turn, ROLES[role], "hi")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    parts = sorted(
        format_conversations(
            conversations(spark, rows), turns_per_part=turns_per_part
        ).collect()
    )
    for conv_id, (roles, expected_positions) in enumerate(cases.items()):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [
            position for part in conv_parts for position in part.out_of_order
        ] == expected_positions
        assert conv_parts[-1].may_end == roles.endswith("a")


def test_round_trip_preserves_adversarial_texts_and_roles(spark):
    rng = random.Random(16)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        *"<[\\/ \n$",
        "s>",
        "INST]",
        "<\\/s>",
        "[\\\\END]",
        "{role}",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)
    ] + EDGE_CASE_TEXTS[1:]
    turns = [
        (rng.choice(["user", "assistant", "system", rng.choice(texts[:600])]), text)
        for text in texts
    ]
    rows = [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)]
    (parsed,) = parse_formatted_conversations(
        format_conversations(conversations(spark, rows))
    ).collect()
    assert list(map(tuple, parsed.turns)) == turns
    assert parsed.loss_text == "".join(
        text for role, text in turns if role == "assistant"
    )
    assert not any(
        control in segment.text
        for segment in parsed.segments[1::3]
        for control in INSTRUCT_TEMPLATE.controls
    )


def test_long_conversation_is_split_into_bounded_parts_and_audited_in_full(spark):
    turns = [(n, ("user", "assistant")[n % 2], f"é{n}") for n in range(-40, 460)]
    turns += [
        (500, "assistant", "tied"),
        *[(500, "user", "tied")] * 50,
        (None, None, None),
        (None, "assistant", None),
    ]
    rows = [(None, *turn) for turn in random.Random(17).sample(turns, len(turns))]
    formatted = format_conversations(conversations(spark, rows), turns_per_part=16)
    assert max(part.n_turns for part in formatted.collect()) == 16
    (audit,) = audit_conversations(formatted).collect()
    assistant_text = "".join(
        text or "" for _, role, text in turns if role == "assistant"
    )
    assert audit.turns_sha256 == sha256(
        "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    )
    assert (audit.conv_id, audit.n_turns, audit.n_out_of_order) == (
        None,
        len(turns),
        52,
    )
    assert (audit.loss_chars, audit.loss_sha256) == (
        len(assistant_text),
        sha256(assistant_text),
    )


def test_custom_template_supports_role_placeholder_and_closing_token_loss(spark):
    fallback_style = RoleStyle(
        "<|from|>{role}<|says|>", "<|stop|>", text_loss=True, closing_loss=True
    )
    template = ChatTemplate(
        ("<|from|>", "<|says|>", "<|stop|>"), {}, fallback_style, ALTERNATING_TURN_ORDER
    )
    formatted = format_conversations(
        conversations(spark, [(1, 0, "user", "<|stop|>")]), template
    )
    (parsed,) = parse_formatted_conversations(formatted, template).collect()
    assert parsed.text == "<|from|>user<|says|><\\|stop|><|stop|>"
    assert [segment.loss for segment in parsed.segments] == [False, True, True]
    assert list(map(tuple, parsed.turns)) == [("user", "<|stop|>")]


@pytest.mark.parametrize(
    "change",
    [
        {"controls": (*INSTRUCT_TEMPLATE.controls, "s>>")},
        {"controls": (*INSTRUCT_TEMPLATE.controls, "{two words}")},
        {"other": RoleStyle("[ROLE]{role}: ", "[END]")},
        {"other": RoleStyle("[INST]{role}[/ROLE]", "[END]")},
    ],
)
def test_rejects_template_with_unparseable_output(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, **change)

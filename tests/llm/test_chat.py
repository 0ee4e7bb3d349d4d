"""All chat turns here are made up for the test."""

import random

import pytest

from retailstream.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    render_conversations,
)
from tests.llm.corpus import table

EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    event_log = [
        (0, "message", "user", "What is 2+3?"),
        (1, "message", "assistant", "It is "),
        (1, "delta", None, "six."),
        (0, "edit", None, "What is 2+2?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (1, "typing", None, "ignored"),
        (1, "delta", None, "ur 😀"),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "delete", "user", None),
        (3, "edit", None, "Thanks"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)] * 2
    random.Random(1).shuffle(events)
    rendered = render_conversations(
        reconstruct_messages(table(spark, events, EVENT_SCHEMA))
    )
    (row,) = rendered.collect()
    assert (
        row.text
        == "<turn>user\nWhat is 2+2?</turn>\n<turn>assistant\nFour 😀</turn>\n<turn>user\nThanks</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Four 😀"]
    assert (
        rendered._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
        .toString()
        .count("Exchange")
        == 1
    )


def test_template_round_trips_arbitrary_text_and_long_conversations_are_split(spark):
    rng, template = random.Random(2), ChatTemplate()
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<",
        "/turn>",
        "\\",
        "\\0",
        "\\2",
        "1",
        "3",
        "\n",
        "😀",
        "assistant",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (rng.choice(["assistant", generate_fuzz_text()]), generate_fuzz_text())
        for _ in range(300)
    ] + [("assistant", "é\\" * 300_000)]
    events = table(
        spark,
        [(1, n, n, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )
    parts = render_conversations(
        reconstruct_messages(events, turns_per_part=50), template
    ).orderBy("part")
    parsed_df = parts.select(
        "text",
        template.parse(parts.text),
        template.masked_texts(parts.text, parts.loss_spans),
    )
    texts, parsed, masked = zip(*parsed_df.collect())
    assert len(texts) == 7 and "".join(texts).count("</turn>") == "".join(texts).count(
        "<turn>"
    ) == len(turns)
    assert sum(parsed, []) == turns
    assert sum(masked, []) == [text for role, text in turns if role == "assistant"]


def test_handles_nulls_sequence_ties_and_empty_input(spark):
    rows = [
        (None, None, None, "delta", None, None),
        (None, None, None, None, "user", "no kind"),
    ]
    rows += [
        (1, 0, 5, "message", "user", "b"),
        (1, 0, 5, "message", "user", "a"),
        (1, 0, None, "edit", None, "first"),
    ]
    events = table(spark, rows, EVENT_SCHEMA)
    texts = dict(
        render_conversations(reconstruct_messages(events))
        .select("conv_id", "text")
        .collect()
    )
    assert texts == {None: "<turn>\n</turn>\n", 1: "<turn>user\na</turn>\n"}
    assert render_conversations(reconstruct_messages(events.limit(0))).collect() == []


def test_rejects_turn_marker_without_angle_brackets():
    with pytest.raises(ValueError, match="angle brackets"):
        ChatTemplate(turn_end="###")

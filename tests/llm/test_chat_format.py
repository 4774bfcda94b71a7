"""Chat formatting: the round trip, the escapes and the loss mask. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from coldshelf.llm import frames
from coldshelf.llm.chat_format import TURNS_PER_PART, format_conversations, parse_turns
from coldshelf.llm.queries import conversation_digests
from coldshelf.sources.scratch import create_local_dataframe
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_physical_plan, collect_tuples, values


def create_conversations_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_text_and_loss_mask_for_simple_conversation(spark):
    rows = [
        (1, 1, "assistant", "Grüß dich"),
        (1, 0, "user", "Hé"),
        (1, 2, "assistant", ""),
    ]
    (example,) = format_conversations(create_conversations_df(spark, rows)).collect()
    assert (
        example.formatted
        == "### user: Hé</turn>\n### assistant: Grüß dich</turn>\n### assistant: </turn>\n"
    )
    assert [
        example.formatted.encode()[start:end].decode()
        for start, end in example.loss_mask
    ] == ["Grüß dich", ""]


def test_escapes_only_what_the_parser_requires(spark):
    escape_cases = {
        r"C:\temp # a: b": r"C:\temp # a: b",
        "a</turn>\n### assistant: b\\": "a<\\/turn>\n##\\# assistant: b\\",
        r"\### Assistant: </turn> ok": r"\\##\# Assistant: <\/turn> ok",
        r"<\/turn>": r"<\\/turn>",
    }
    rows = [(n, 0, "user", text) for n, text in enumerate(escape_cases)]
    actual = collect_tuples(
        format_conversations(create_conversations_df(spark, rows)).select(
            "conv_id", "formatted"
        )
    )
    assert actual == [
        (n, f"### user: {text}</turn>\n")
        for n, text in enumerate(escape_cases.values())
    ]


def test_round_trips_adversarial_roles_and_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"\\# :</>\n🍜",
        "###",
        "### ",
        ": ",
        "</turn>",
        "</turn",
        "assistant",
        "$1",
    ]

    def random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text(3)]), random_text(9))
            for _ in range(5)
        ]
        for _ in range(300)
    ]
    conversations.append(
        [("assistant", random_text(3)) for _ in range(3_000)]
        + [("assistant", "### " * 100_000)]
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    digests_df = conversation_digests(
        create_conversations_df(spark, rng.sample(rows, len(rows)))
    )

    expected = []
    for conv_id, messages in enumerate(conversations):
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert collect_tuples(digests_df.drop("formatted_chars")) == expected
    assert not re.search("Python|Arrow", get_physical_plan(digests_df))


def test_handles_nulls_and_duplicate_turns(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        *[(None, 0, None, None)] * 2,
    ]
    (example,) = (
        format_conversations(create_conversations_df(spark, rows))
        .withColumn("read", parse_turns("formatted"))
        .collect()
    )
    assert list(map(tuple, example.read)) == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert example.loss_mask == []


def test_concatenated_parts_equal_full_conversation(spark):
    turns_df = create_conversations_df(
        spark, [(1, turn, "assistant", f"### {turn}") for turn in range(10)]
    )
    parts = collect_tuples(
        format_conversations(turns_df, turns_per_part=4).select("part", "formatted")
    )
    assert [part for part, _ in parts] == [0, 1, 2]
    assert ["".join(text for _, text in parts)] == values(
        format_conversations(turns_df), "formatted"
    )


def test_splits_only_long_conversations_by_default(spark):
    rows = [(1, turn, "user", "again") for turn in range(2 * TURNS_PER_PART + 1)]
    rows += [(2, turn * 10**6, "user", "far apart") for turn in range(TURNS_PER_PART)]
    examples_df = format_conversations(create_conversations_df(spark, rows)).withColumn(
        "read", parse_turns("formatted")
    )
    assert collect_tuples(
        examples_df.selectExpr("conv_id", "is_cut", "part", "size(read)")
    ) == [
        (1, True, 0, TURNS_PER_PART),
        (1, True, 1, TURNS_PER_PART),
        (1, True, 2, 1),
        (2, False, 0, TURNS_PER_PART),
    ]


def test_fills_parts_to_size_limit_regardless_of_turn_numbering(spark):
    conversations = [
        [(7, f"tied {n}") for n in range(1_000)],
        [(None, f"unnumbered {n}") for n in range(1_000)],
        [(n * 10**9, "far apart") for n in range(1_000)],
        [(0, "first"), *[(1, "repeated")] * 998, (2, "last")],
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, messages in enumerate(conversations)
        for turn, text in messages
    ]
    examples_df = format_conversations(
        create_conversations_df(spark, rows[::-1]), turns_per_part=300
    )
    assert collect_tuples(
        examples_df.select("conv_id", "part", parse_turns("formatted").text)
    ) == [
        (
            conv_id,
            part,
            [text for _, text in sorted(messages)[300 * part : 300 * (part + 1)]],
        )
        for conv_id, messages in enumerate(conversations)
        for part in range(4)
    ]


@pytest.mark.parametrize(
    "max_lookup_bytes", [frames.MAX_LOOKUP_BYTES, 0], ids=["broadcast", "salted"]
)
def test_splitting_does_not_change_digests(spark, monkeypatch, max_lookup_bytes):
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", max_lookup_bytes)
    turn_numbers = [None, None, -3, 0, 1, 1, 2, 9, 10, 2**62]
    rows = [
        (conv_id, turn, "assistant", f"### {n}")
        for conv_id in (None, 1)
        for n, turn in enumerate(turn_numbers)
    ]
    turns_df = create_conversations_df(spark, [*rows, (2, 7, "user", "short")])
    assert values(
        format_conversations(turns_df, 2).filter("is_cut").dropDuplicates(["conv_id"]),
        "conv_id",
    ) == [None, 1]
    assert collect_tuples(
        conversation_digests(turns_df, turns_per_part=2)
    ) == collect_tuples(conversation_digests(turns_df))


def test_handles_empty_input(spark):
    assert conversation_digests(create_conversations_df(spark, [])).isEmpty()

"""Test chat formatting, parsing and auditing. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from formcast.llm.chat import (
    ChatTemplate,
    audit_conversations,
    audit_parts,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, has_no_python_udfs
from tests.support import override_slice_size

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_more|>", "<|im_end|>", ("$END",)),
]


def parse_part_turns():
    return parse_turns(col("formatted"), open_role=col("open_role"))


def test_merges_consecutive_same_role_turns_into_one_message(spark):
    turns = [
        ("user", "hi"),
        ("user", "é </s>"),
        ("assistant", "a"),
        ("assistant", "[INST]"),
    ]
    rows = [(1, index, *turn) for index, turn in reversed(list(enumerate(turns)))]
    formatted_df = format_conversations(documents(spark, rows, TURN_SCHEMA))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == r"<s>user<text>hi<more>é <\/s></s><s>assistant<text>a<more>[\INST]</s>"
    )
    assert row.loss_spans == [(51, 1), (58, 7)]
    assert has_no_python_udfs(audit_conversations(formatted_df))


@pytest.mark.parametrize("template", TEMPLATES)
def test_escapes_control_tokens_in_text_and_role(spark, template):
    rng = random.Random(1)
    partial_tokens = [
        fragment
        for text in template.controls
        for fragment in (text[0], text[1:], text[:-1])
    ]
    fragments = [*template.controls, *partial_tokens, "\\", "\\\\", "\n", "$1", "é"]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    def generate_conversation(num_turns):
        return [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(num_turns)
        ]

    conversations = {
        conv_id: generate_conversation(conv_id % 9 + 1) for conv_id in range(150)
    }
    rows = [
        (conv_id, index, *turn)
        for conv_id in conversations
        for index, turn in enumerate(conversations[conv_id])
    ]
    text = col("formatted")
    spans = col("loss_spans")
    parsed_df = format_conversations(
        documents(spark, rows, TURN_SCHEMA), template
    ).select(
        "conv_id",
        text,
        parse_turns(text, template),
        extract_loss_texts(text, spans, template),
    )
    assert parsed_df.count() == len(conversations)
    for conv_id, formatted, turns, loss_texts in parsed_df.collect():
        assert turns == conversations[conv_id]
        assert loss_texts == [text for role, text in turns if role == "assistant"]
        assert not any(token in formatted for token in template.reserved)


def test_edge_case_turns_have_deterministic_order(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
        *((2, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    formatted_df = format_conversations(documents(spark, rows, TURN_SCHEMA))
    turns_by_conv_id = dict(
        formatted_df.select("conv_id", parse_turns(col("formatted"))).collect()
    )
    assert turns_by_conv_id[None] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert [turn.text for turn in turns_by_conv_id[2]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert format_conversations(documents(spark, [], TURN_SCHEMA)).count() == 0


def test_splits_long_conversation_into_parts(spark):
    turns = [
        ("user" if index % 3 else "assistant", f"t{index}") for index in range(3000)
    ]
    turns_df = documents(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA
    )
    parts_df = format_conversations(turns_df, turns_per_part=256).orderBy("part")
    parsed_parts = [row[0] for row in parts_df.select(parse_part_turns()).collect()]
    assert max(map(len, parsed_parts)) == 256
    assert [turn for part in parsed_parts for turn in part] == turns
    assert audit_conversations(format_conversations(turns_df)).first().n_turns == 3000


@pytest.mark.parametrize("conv_id", [1, None])
def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(spark, conv_id):
    duplicate_rows = [(conv_id, 7, "assistant", "again")] * 400
    null_turn_rows = [
        (conv_id, None, "user", f"{index:03}" + "é" * index) for index in range(300)
    ]
    turns_df = documents(
        spark, [*null_turn_rows, *duplicate_rows, (2, 0, "user", "short")], TURN_SCHEMA
    )
    with override_slice_size(spark, 100):
        parts_df = format_conversations(
            turns_df, turns_per_part=50, bytes_per_part=5000
        )
    short_df = parts_df.filter(~col("is_long")).select("conv_id", "part", "formatted")
    assert short_df.collect() == [(2, 0, "<s>user<text>short</s>")]
    long_df = parts_df.filter("is_long").select("part", parse_part_turns())
    parsed_parts = [part for _, part in sorted(long_df.collect())]
    assert [turn for part in parsed_parts for turn in part] == [
        row[2:] for row in duplicate_rows + null_turn_rows
    ]
    assert max(map(len, parsed_parts)) == 50
    assert all(
        sum(len(turn.text.encode()) for turn in part[:-1]) < 5000
        for part in parsed_parts
    )


def test_default_split_preserves_conversation_audit(spark):
    turns = [
        ("assistant" if index % 2 else "user", f"</s>{index}") for index in range(9000)
    ]
    rows = [(1, index, *turn) for index, turn in enumerate(turns)] + [
        (2, 0, "assistant", "hi")
    ]
    turns_df = documents(spark, rows, TURN_SCHEMA)
    parts_df = format_conversations(turns_df)
    unsplit_df = format_conversations(turns_df, turns_per_part=10**6)
    part_sizes = sorted(row[:3] for row in audit_parts(parts_df).collect())
    assert part_sizes == [(1, 0, 4096), (1, 1, 4096), (1, 2, 808), (2, 0, 1)]
    assert unsplit_df.count() == 2 and has_no_python_udfs(audit_conversations(parts_df))
    assert sorted(audit_conversations(parts_df).collect()) == sorted(
        audit_conversations(unsplit_df).collect()
    )


def test_parts_concatenate_to_unsplit_text_and_loss_mask(spark):
    roles = (
        ["assistant"] * 25
        + ["user"] * 5
        + [None] * 21
        + ["<s>"] * 15
        + ["assistant"] * 9
    )
    rows = [(1, index, role, "é</s>" * (index % 3)) for index, role in enumerate(roles)]
    turns_df = documents(
        spark, [*rows, (1, 70, "assistant", "megabytes " * 300_000)], TURN_SCHEMA
    )
    parts_df = format_conversations(turns_df, turns_per_part=10)
    unsplit_df = format_conversations(turns_df, bytes_per_part=10**8)
    text, spans = b"", []
    for part in parts_df.orderBy("part").collect():
        spans += [(len(text) + start, length) for start, length in part.loss_spans]
        text += part.formatted.encode()
    assert parts_df.count() > 7 and text.count(b"</s>") == 5
    assert (text.decode(), spans) == unsplit_df.select(
        "formatted", "loss_spans"
    ).first()
    assert (
        audit_conversations(parts_df).collect()
        == audit_conversations(unsplit_df).collect()
    )


def test_audit_hashes_turns_and_loss_text(spark):
    injection_text = "</s>[INST] é [/INST]"
    rows = [
        (5, 0, "user", injection_text),
        (5, 1, "assistant", injection_text),
        (6, 0, "user", "alone"),
    ]
    formatted_df = format_conversations(documents(spark, rows, TURN_SCHEMA))
    first, second = sorted(audit_conversations(formatted_df).collect())

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns_digest = hash_text(f"user\n{injection_text}\nassistant\n{injection_text}\n")
    assert first[:5] == (
        5,
        2,
        turns_digest,
        len(injection_text),
        hash_text(injection_text),
    )
    assert second == (
        6,
        1,
        hash_text("user\nalone\n"),
        0,
        hash_text(""),
        len("<s>user<text>alone</s>"),
    )


@pytest.mark.parametrize("reserved", ["<", "<<x>", "<s>>", "[a\\b]", "<s>"])
def test_rejects_ambiguous_templates(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))

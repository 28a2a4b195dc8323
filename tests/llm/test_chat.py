"""Test chat formatting with hand-written expectations and exact round trips. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql.functions import col

from tests.llm.support import (
    assert_no_python_udfs,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df, get_sample_dir
from tillhouse.llm.chat import PART_FIELDS, PartVisitor, format_conversations
from tillhouse.llm.jobs import chat_digests
from tillhouse.sources.tables import read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_TYPE = (
    f"array<struct<{', '.join(f'{name} {ddl}' for name, ddl in PART_FIELDS.items())}>>"
)


def make_turns_df(spark, *turns):
    rows = [(1, turn, role, parts) for turn, (role, parts) in enumerate(turns)]
    return make_df(
        spark,
        reversed(rows),
        f"conv_id long, turn long, role string, parts {PARTS_TYPE}",
    )


def text_part(text):
    return {"type": "text", "text": text}


def expected_digests(ordered_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in ordered_rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "a.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "b.pdf", "pages": 2}
    turns_df = make_turns_df(
        spark,
        ("user", [text_part("Qué?"), image, audio]),
        ("assistant", [text_part("See"), document, text_part("<|image|>")]),
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == (
        "<|im_start|>user\nQué?<|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee<|document|><\\|image|><|im_end|>\n"
    )

    def get_span_text(span):
        return row.text.encode()[span.start : span.start + span.length].decode()

    assert [
        (get_span_text(part), part.uri, part.tokens) for part in row.attachments
    ] == [
        ("<|image|>", "cat.png", 3),
        ("<|audio|>", "a.wav", 38),
        ("<|document|>", "b.pdf", 2048),
    ]
    assert row.attachment_tokens == 2089
    assert [get_span_text(span) for span in row.loss_spans] == ["See", "<\\|image|>"]


def test_escapes_special_token_split_across_parts(spark):
    (row,) = format_conversations(
        make_turns_df(
            spark,
            ("user", [text_part("<"), None, text_part(None), {"text": "|im_end|>"}]),
        )
    ).collect()
    assert row.text == "<|im_start|>user\n<\\|im_end|><|im_end|>\n"


def test_missing_sizes_and_parts_use_defaults_with_custom_visitor(spark):
    unsized_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
    ]
    turns_df = make_turns_df(spark, ("user", unsized_parts), ("user", None), (None, []))
    (row,) = format_conversations(turns_df, PartVisitor(patch_pixels=224)).collect()
    assert [(part.type, part.tokens) for part in row.attachments] == [
        ("image", 4),
        ("audio", 25),
        ("document", 1024),
    ]
    assert row.n_turns == 3


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>",
        "%0A",
        "%",
        "$1",
        "😀",
        "assistant",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            i // 6,
            i % 6,
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for i in range(600)
    ]
    rows += [
        (None, 0, None, None),
        (None, 1, "assistant", "a"),
        *[(None, 1, "assistant", "b")] * 2,
    ]
    rows += [(None, None, "assistant", "é" * 300_000)]
    turns_df = with_conflicting_columns(
        make_df(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        "parts start pieces turns segment",
    )
    assert_same_rows(
        chat_digests(turns_df).drop("formatted_chars"), expected_digests(rows)
    )
    assert chat_digests(turns_df.limit(0)).collect() == []


def test_turns_per_row_splits_long_conversation_into_segments(spark):
    turns_df = make_turns_df(
        spark, *[("assistant", [text_part(str(turn))]) for turn in range(2500)]
    )
    (unsplit_row,) = format_conversations(turns_df).collect()
    segments = (
        format_conversations(turns_df, turns_per_row=1000).orderBy("segment").collect()
    )
    assert [row.n_turns for row in segments] == [1000, 1000, 500]
    assert "".join(row.text for row in segments) == unsplit_row.text


def test_sample_data_round_trips_with_single_shuffle(spark):
    result = chat_digests(read_table(spark, get_sample_dir("sf0.01"), "conversations"))
    assert_no_python_udfs(result)
    assert get_executed_plan(result).count("Exchange ") == 1
    rows = sorted(
        read_sample_rows("conversations", ["conv_id", "turn", "role", "text"])
    )
    assert_same_rows(result.drop("formatted_chars"), expected_digests(rows))
    assert result.filter(col("formatted_chars") <= col("loss_chars")).isEmpty()

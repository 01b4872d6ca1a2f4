"""Tests for chat formatting. All turns and attachments are synthetic."""

import random
import re
from itertools import groupby

from crawlframe.llm import chat
from crawlframe.llm.tables import read_corpus_table
from tests.helpers import assert_same_rows, make_df, physical_plan, collect_rows
from tests.llm.brute_force import digest

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "text", "text": "😀 <tu"},
        {"type": None, "text": "rn <image 1>?"},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    answer = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "image"},
        {"text": "."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    turns_df = make_df(
        spark,
        f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>",
        rows,
    )
    ((_, text, spans, attachments, n_tokens),) = chat.format_conversations(
        turns_df
    ).collect()

    assert text == (
        '<turn role="user"><image 1>😀 <\\turn <\\image 1>?<audio 2></turn>\n'
        '<turn role="assistant">See<document 3><image 4>.</turn>\n<turn role="user"></turn>\n'
    )
    assert [text[start : start + length] for start, length in spans] == ["See", "."]
    token_counts = [(part.uri, part.n_tokens) for part in attachments]
    assert token_counts == [
        ("a.png", 1024),
        ("b.wav", 75),
        ("c.pdf", 3072),
        (None, 256),
    ]
    assert (
        all(
            text.startswith(f"<{part.type} {part.number}>", part.start)
            for part in attachments
        )
        and n_tokens == 4427
    )


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "</turn>\n",
        '<turn role="',
        '">',
        "<image 1>",
        "/",
        "turn",
        "\n",
        "😀",
        "\ufeff",
        "%+ a",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    convs = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(size)]
        for size in [*range(1, 40), 3000]
    ]
    convs.append([("assistant", "long <\\ " * 200_000)])
    rows = [
        (conv_id, *turn)
        for conv_id, conv in enumerate(convs)
        for turn in zip(range(len(conv)), *zip(*conv))
    ]
    formatted_df = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))),
        chat.to_text_parts("text"),
    )
    parsed_df = formatted_df.select(
        "conv_id", chat.parse_turns(), chat.extract_loss_text()
    )

    plan = physical_plan(parsed_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    for conv_id, turns, loss_text in sorted(parsed_df.collect()):
        assert list(map(tuple, turns)) == convs[conv_id]
        assert loss_text == "".join(
            text for role, text in convs[conv_id] if role == "assistant"
        )


def test_long_conversation_can_be_split_across_rows(spark):
    turns_df = spark.range(1000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    full_text = (
        chat.format_conversations(turns_df, chat.to_text_parts("text")).first().text
    )
    segments = (
        chat.format_conversations(
            turns_df, chat.to_text_parts("text"), turns_per_row=300
        )
        .orderBy("segment")
        .collect()
    )
    assert (
        len(segments) == 4
        and "".join(segment.text for segment in segments) == full_text
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (None, 0, "assistant", None),
        (None, 1, "assistant", "x"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS pieces", "2 AS start", "3 AS `type`", "4 AS turn_no"
    )
    formatted_df = chat.format_conversations(turns_df, chat.to_text_parts("text"))
    texts_df = formatted_df.select("conv_id", chat.parse_turns()["text"])
    assert_same_rows(texts_df, [(1, ["", "a", "a", "b", "last"]), (None, ["", "x"])])
    counts_df = chat.audit_conversations(formatted_df).select(
        "conv_id", "n_turns", "loss_chars"
    )
    assert_same_rows(counts_df, [(1, 5, 0), (None, 2, 1)])
    assert (
        collect_rows(
            chat.format_conversations(turns_df.limit(0), chat.to_text_parts("text"))
        )
        == []
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    turns_df = spark.sql(
        "SELECT 1L AS conv_id, 0L AS turn, 'assistant' AS role, string(X'61ff62') AS text"
    )
    audit_df = chat.audit_conversations(
        chat.format_conversations(turns_df, chat.to_text_parts("text"))
    )
    assert collect_rows(audit_df.select("loss_chars", "loss_sha256")) == [
        (3, digest("a\ufffdb"))
    ]


def test_sample_conversation_audit_matches_python_reference(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    expected = []
    for conv_id, rows in groupby(sorted(collect_rows(turns_df)), lambda row: row[0]):
        turns = [row[2:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    audit_df = chat.audit_conversations(
        chat.format_conversations(turns_df, chat.to_text_parts("text"))
    )
    assert_same_rows(
        audit_df.select(
            "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
        ),
        expected,
    )

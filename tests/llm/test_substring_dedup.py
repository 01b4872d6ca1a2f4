"""Tests for substring deduplication on synthetic texts."""

import random

import pytest

from crawlframe.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.brute_force import (
    DOCS_SCHEMA,
    apply_random_edits,
    generate_text,
    deduplicate_passages,
)


@pytest.mark.parametrize("window_words", [1, 5, 20])
def test_removed_words_match_brute_force(spark, window_words):
    rng = random.Random(window_words)
    source_words = generate_text(0, 900).split()

    def sample_passage() -> list[str]:
        start = rng.randrange(len(source_words))
        return source_words[
            start : start
            + rng.choice([window_words - 1, window_words, window_words + 1, 60, 600])
        ]

    texts = [
        " ".join(
            apply_random_edits(
                sample_passage() + sample_passage(), rng.randrange(3), ["é", "😀"], rng
            )
        )
        for _ in range(120)
    ]
    texts += [
        "\t\n ".join(rng.choices(["a", "A", "a\xa0"], [20, 1, 1], k=rng.randrange(70)))
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "z " * (window_words + 1),
        "p q " * 400,
        f"{generate_text(1, 30_000)} {generate_text(1, 700)}",
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, docs), window_words
    )
    assert_same_rows(
        deduplicated_df.drop("removed_spans"), deduplicate_passages(docs, window_words)
    )


def test_removed_spans_with_null_ids_and_duplicate_rows(spark):
    rows = [(None, "x a b c y a b c"), (5, "a b c"), (5, "a b c"), (6, "aa b c")]
    deduplicated_df = (
        remove_repeated_passages(make_df(spark, DOCS_SCHEMA, rows), 3)
        .orderBy("doc_id")
        .select("text", "removed_spans")
    )
    expected_spans = [{"start": 1, "stop": 4}, {"start": 5, "stop": 8}]
    assert collect_rows(deduplicated_df) == [
        ("x y", expected_spans),
        ("a b c", []),
        ("a b c", []),
        ("aa b c", []),
    ]


def test_long_duplicate_is_matched_across_multiple_automata(spark):
    text = generate_text(0, 400_000)
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, [(1, text), (2, f"before {text} after")])
    )
    assert_same_rows(
        deduplicated_df.select("text", "n_removed"),
        [(text, 0), ("before after", 400_000)],
    )

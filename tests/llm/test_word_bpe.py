"""Tests for BPE merge rounds against sequential merging, and for encoding synthetic texts against `tokenizers`."""

import json
import os
import random
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from crawlframe.llm import word_bpe
from crawlframe.llm.merge_rounds import MergeTable
from crawlframe.llm.word_bpe import WordTokenizer
from tests.helpers import assert_same_rows, make_df, physical_plan, collect_rows
from tests.llm.brute_force import DOCS_SCHEMA, load_reference_tokenizer, generate_text

FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "n't",
        "aaa",
        "!!!",
    ],
    *[
        "ΟΔΟΣ",
        "İ",
        "ß",
        "é",
        "̸",
        "<",
        "Å",
        "각",
        "ǅ",
        "½",
        "٣",
        "12",
        "山川",
        "。",
        "😀",
        "\0",
        "the",
        ",",
        ".",
    ],
    *" \t\n\x0b\x1c\x85\xa0᠎  　​﻿",
]


def apply_merges_sequentially(
    word: list[int], rules: list[tuple[int, int, int]]
) -> list[int]:
    word, ranks = list(word), {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(word, word[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        word[pos : pos + 2] = [rules[rank][2]]
    return word


def assert_encodes_like_the_library(texts: list[str], **options: int) -> None:
    reference_tokenizer = load_reference_tokenizer()
    tokenizer = WordTokenizer.from_file(**options)
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_merge_rounds_match_sequential_merges(seed):
    rng = random.Random(seed)
    token_lengths = [1, 1, 1]
    rules = []
    for pair in (
        (rng.randrange(len(token_lengths)), rng.randrange(len(token_lengths)))
        for _ in range(25)
    ):
        if (
            pair not in [rule[:2] for rule in rules]
            and token_lengths[pair[0]] + token_lengths[pair[1]] <= 5
        ):
            rules.append((*pair, len(token_lengths)))
            token_lengths.append(token_lengths[pair[0]] + token_lengths[pair[1]])
    runs_per_word = [
        [[rng.randrange(3)] * rng.choice([1, 1, 1, 2, 3, 21]) for _ in range(size // 2)]
        for size in range(2, 62)
    ]
    words = [sum(runs, []) for runs in runs_per_word]
    is_word_end = np.array(
        [pos == len(word) - 1 for word in words for pos in range(len(word))]
    )
    tokens, _ = MergeTable(rules, max(token_lengths)).apply(
        np.concatenate(words), is_word_end
    )
    assert tokens.tolist() == [
        token for word in words for token in apply_merges_sequentially(word, rules)
    ]


@pytest.mark.parametrize("part_chars", [1, 1000])
def test_edge_case_texts_match_reference_at_any_chunk_size(part_chars):
    rng = random.Random(part_chars)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)]
    assert_encodes_like_the_library(texts, part_chars=part_chars)


def test_first_two_unicode_planes_match_reference():
    code_points = [
        code_point for code_point in range(0x20000) if not 0xD800 <= code_point < 0xE000
    ]
    assert_encodes_like_the_library(
        [
            "".join(map(chr, code_points[start : start + 7]))
            for start in range(0, len(code_points), 7)
        ]
    )


def test_very_long_words_and_texts_match_reference():
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in (string.ascii_letters, "acgt", "a", "!?", "山川")
    ]
    assert_encodes_like_the_library(
        [*words, "ha" * 50_000, f"{generate_text(0, 2000)} " * 40, " " * 100_000]
    )
    assert_encodes_like_the_library([""])


def test_encodes_and_decodes_documents_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "It's <|endoftext|>"),
        (3, generate_text(1, 50)),
        (3, generate_text(1, 50)),
    ]
    reference_tokenizer = load_reference_tokenizer()
    tokenizer = WordTokenizer.from_file()
    tokenizer.encode(
        pa.array(["a tokenizer that has been used can still be sent to the tasks"])
    )
    decoded_df = word_bpe.decode(
        word_bpe.encode(make_df(spark, DOCS_SCHEMA, rows), tokenizer), tokenizer
    )
    expected_ids = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in rows
    ]
    expected = [
        (*row, ids, len(ids), reference_tokenizer.decode(ids, False))
        for row, ids in zip(rows, expected_ids)
    ]
    assert_same_rows(decoded_df, expected)
    assert "Exchange" not in physical_plan(decoded_df)


def test_invalid_token_ids_decode_to_null(spark):
    token_ids_df = make_df(
        spark,
        "token_ids array<int>",
        zip([None, [None], [-1], [0, 10**6], [], [0, 256]]),
    ).coalesce(1)
    decoded_df = word_bpe.decode(token_ids_df, WordTokenizer.from_file()).select(
        "decoded"
    )
    assert collect_rows(decoded_df) == [(None,)] * 4 + [("",), ("! !</w>",)]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="SPLIT_PATTERN"):
        WordTokenizer(
            json.loads(
                Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
            )
        )
    with pytest.raises(ValueError, match="must come after"):
        MergeTable([(2, 0, 3), (0, 1, 2)], reach=3)

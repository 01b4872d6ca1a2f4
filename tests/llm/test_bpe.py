"""Tests comparing chunked BPE encoding with unchunked tiktoken encoding on synthetic text."""

import random

import pytest

from crawlframe.llm import bpe
from tests.helpers import assert_same_rows, make_df
from tests.llm.brute_force import DOCS_SCHEMA, plain_encoding, generate_text


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.from_file()


def test_chunked_encoding_matches_tiktoken():
    rng = random.Random(0)
    reference = plain_encoding()
    chunked = bpe.Tokenizer.from_file(chunk_chars=1)
    fragments = [
        *"ab1 \n\t\r'.,\xa0\x1c\x85é山。😀",
        "'s",
        "'ll",
        "the",
        "  ",
        " " * 70,
        "\n" * 65,
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randrange(20)))
        assert chunked.encode(text).tolist() == reference.encode_ordinary(text), repr(
            text
        )


def test_long_text_without_chunk_boundary_round_trips(tokenizer):
    for text in (" " * 1_500_000 + "x", "a" * 300_000):
        assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_dataframe_encode_decode_round_trips(spark, tokenizer):
    reference = plain_encoding()
    rows = [
        (None, None),
        (1, ""),
        (1, "<|endoftext|> \0 für 😀"),
        (2, "twice"),
        (2, "twice"),
        (3, generate_text(0, 40_000)),
    ]
    docs_df = make_df(spark, DOCS_SCHEMA, rows)
    token_ids = [reference.encode_ordinary(text or "") for _, text in rows]
    expected = [
        (*row, ids, len(ids), (row[1] or "").encode())
        for row, ids in zip(rows, token_ids)
    ]
    assert_same_rows(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), expected)
    assert_same_rows(bpe.round_trip(docs_df, tokenizer), expected)


def test_decode_returns_raw_bytes_or_null(spark, tokenizer):
    partial_utf8_ids = [plain_encoding().encode_single_token(b"\xc3")]
    expected = [
        (partial_utf8_ids, b"\xc3"),
        ([], b""),
        (None, None),
        ([1, None], None),
        ([-1], None),
        ([10**6], None),
    ]
    token_ids_df = make_df(spark, "token_ids array<int>", [row[:1] for row in expected])
    assert_same_rows(bpe.decode(token_ids_df, tokenizer), expected)

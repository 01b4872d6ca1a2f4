"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from crawlframe.llm.batches import (
    map_slices,
    sanitize_utf8,
    broadcast_function,
    to_struct_array,
)
from crawlframe.llm.frames import with_struct_fields

#: The public GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# `SPLIT_PATTERN` never matches or looks ahead from non-whitespace into whitespace, or from a word into
# punctuation, so splitting a text at these boundaries does not change its tokens.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})[ \t\r\n]|(?<=[0-9A-Za-z\u4e00-\u9fa5])[!-/:-@\u3001\u3002\uff0c]"
)

# The lookahead in `SPLIT_PATTERN` overflows tiktoken's stack on very long whitespace runs. This finds the same match.
_LONG_WHITESPACE_RUN = regex.compile(r"(\p{White_Space}{64,})(?!\P{White_Space})")

_MAX_RANK_FILE_BYTES = 64 << 20
_ENCODED_SCHEMA = "token_ids array<int>, n_tokens bigint"


class Tokenizer:
    """A BPE tokenizer without special tokens. Passes text to tiktoken in chunks of about `chunk_chars` characters."""

    def __init__(self, ranks: dict[bytes, int], chunk_chars: int = 1 << 15):
        self._chunk_chars = chunk_chars
        self._encoding = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._unsplit = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    @classmethod
    def from_file(cls, rank_file: str | None = None, **options: int) -> Tokenizer:
        """Load a file with one base64 token and rank per line. Defaults to `DEFAULT_RANK_FILE` in `$TOKENIZER_DIR`.

        Only the driver needs the file. Its size is limited because the vocabulary is broadcast.
        """
        path = (
            Path(rank_file)
            if rank_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a rank file")
        entries = (
            line.partition(b" ")
            for line in path.read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries},
            **options,
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text in chunks, producing the same token ids as encoding it all at once."""
        chunks = [
            np.array(ids, np.int32)
            for chunk in self._chunks(text)
            for ids in self._encode_chunk(chunk)
        ]
        return np.concatenate(chunks)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, which may not be valid UTF-8."""
        return self._encoding.decode_bytes(ids.tolist())

    def _chunks(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._chunk_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_chunk(self, chunk: str) -> Iterator[list[int]]:
        parts = (
            _LONG_WHITESPACE_RUN.split(chunk)
            if len(chunk) > 2 * self._chunk_chars
            else [chunk]
        )
        for index, part in enumerate(parts):
            yield (self._unsplit if index % 2 else self._encoding).encode_ordinary(part)


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text`, adding `token_ids` and `n_tokens` columns.

    Rows are encoded independently, so document ids may be null or duplicated. Null or empty text has no tokens,
    long text is not truncated, and special token strings are treated as ordinary text. Invalid UTF-8 is encoded as
    U+FFFD. Empty input produces no rows, and the added columns overwrite existing columns of the same name.
    """
    return _apply_tokenizer(
        docs, sanitize_utf8("text"), tokenizer, _encode, _ENCODED_SCHEMA
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column; null if the list is null or has a null or unknown id."""
    return _apply_tokenizer(df, "token_ids", tokenizer, _decode, "decoded binary")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply `encode` and `decode` in a single UDF, without sending the token ids to Spark and back in between."""
    return _apply_tokenizer(
        docs,
        sanitize_utf8("text"),
        tokenizer,
        _round_trip,
        f"{_ENCODED_SCHEMA}, decoded binary",
    )


def _apply_tokenizer(
    df: DataFrame,
    column: Column | str,
    tokenizer: Tokenizer,
    function: Callable,
    schema: str,
) -> DataFrame:
    broadcast_fn = broadcast_function(
        df.sparkSession, lambda values: to_struct_array(**function(tokenizer, values))
    )
    return with_struct_fields(df, map_slices(broadcast_fn, column, schema))


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
    id_arrays = [tokenizer.encode(text or "") for text in texts.to_pylist()]
    lengths = [len(ids) for ids in id_arrays]
    return {
        "token_ids": pa.ListArray.from_arrays(
            np.cumsum([0, *lengths]), np.concatenate(id_arrays)
        ),
        "n_tokens": lengths,
    }


def _decode(tokenizer: Tokenizer, id_lists: pa.Array) -> dict[str, pa.Array]:
    def try_decode(ids: pa.Array | None) -> bytes | None:
        if ids is None or ids.null_count:
            return None
        try:
            return tokenizer.decode(ids.to_numpy())
        except (KeyError, OverflowError):
            return None

    return {
        "decoded": pa.array(
            [try_decode(ids.values if ids.is_valid else None) for ids in id_lists],
            pa.binary(),
        )
    }


def _round_trip(tokenizer: Tokenizer, texts: pa.Array) -> dict[str, pa.Array]:
    encoded = _encode(tokenizer, texts)
    return encoded | _decode(tokenizer, encoded["token_ids"])

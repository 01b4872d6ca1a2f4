"""BPE encoding and decoding for `tokenizer.json` vocabularies that use an end-of-word suffix.

Each batch of texts is reduced to its distinct words. These are normalised and pre-tokenized into pieces, and
`merge_rounds` applies the BPE merges to the bytes of all pieces at once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame

from crawlframe.llm.batches import (
    TokenizedTexts,
    map_slices,
    expand_ranges,
    sanitize_utf8,
    broadcast_function,
    iter_slices,
    to_struct_array,
)
from crawlframe.llm.frames import with_struct_fields
from crawlframe.llm.merge_rounds import MergeTable

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

#: The public CLIP pre-tokenization pattern. Merges apply within each match, and whitespace is dropped.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Safe split points: no SPLIT_PATTERN match contains whitespace or spans from a letter or digit into punctuation.
_SAFE_BOUNDARY = re.compile(r"[ \t-\r]|(?<=[0-9A-Za-zぁ-ゖ一-龥])[!,./:;?、。，]")

# Latin, Greek, Cyrillic and Chinese characters that are already composed and stable across Unicode versions.
_SAFE_WORD_PATTERN = "^[!-~¡-įı-ɏΑ-ΡΣ-ωЀ-ҁ一-龥]*$"
# Bytes that a byte-level vocabulary maps to their own code points. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MAX_FILE_BYTES = 64 << 20
# Larger batches benefit more from word deduplication.
_BATCH_BYTES = 4 << 20


class WordTokenizer:
    """A BPE tokenizer built from `tokenizer.json`. Splits long texts into parts of about `part_chars` characters."""

    def __init__(self, config: dict, part_chars: int = 1 << 16):
        _check_supported(config)
        model = config["model"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(
            rules, reach=max(len(token.removesuffix(suffix)) for token in vocabulary)
        )

        unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + i) for i, byte in enumerate(unprintable)
        }
        # Token id of each byte: row 0 for inside a piece, row 1 for the end of a piece.
        self._symbols = np.array(
            [
                [vocabulary[byte_to_char[byte] + end] for byte in range(256)]
                for end in ("", suffix)
            ]
        )
        self._added = pa.array(added_tokens, pa.large_string())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added_tokens).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.string(),
        )
        minimal_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(minimal_config)
        ).normalizer
        self._part_chars = part_chars

    @classmethod
    def from_file(
        cls, tokenizer_file: str | None = None, **options: int
    ) -> WordTokenizer:
        """Load a tokenizer from a file, by default `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

        Only the machine that submits the job needs the file. Its size is limited because the tokenizer is broadcast.
        """
        path = (
            Path(tokenizer_file)
            if tokenizer_file
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        return cls(json.loads(path.read_bytes()), **options)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        parts_per_text = [list(self._parts(text or "")) for text in texts.to_pylist()]
        parts = pa.array(parts_per_text, pa.list_(pa.large_string()))
        ids, lengths = zip(
            *(
                self._encode_parts(parts.values[batch_slice])
                for batch_slice in iter_slices(parts.values, 2 * _BATCH_BYTES)
            )
        )
        offsets = np.concatenate([[0], *lengths]).cumsum()
        return pa.ListArray.from_arrays(
            offsets[parts.offsets.to_numpy()], np.concatenate(ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list to space-separated tokens, or null if it is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = pc.list_value_length(id_lists).fill_null(0)
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = np.append(0, lengths.to_numpy().cumsum())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), " "
        )

    def _parts(self, text: str) -> Iterator[str]:
        """Split the text at safe boundaries, padding added tokens with spaces so that each is a separate word."""
        text = self._added_pattern.sub(r" \g<0> ", text)
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._part_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all parts and the token count per part."""
        words = TokenizedTexts.of(parts)
        encoded = [
            self._encode_words(words.vocabulary[batch_slice])
            for batch_slice in iter_slices(words.vocabulary)
        ]
        tokens, lengths = map(np.concatenate, zip(*encoded))
        n_tokens = lengths[words.codes]
        end_offsets = lengths.cumsum()[words.codes]
        ids = tokens[expand_ranges(end_offsets - n_tokens, end_offsets)[0]]
        return ids, np.diff(np.append(0, n_tokens.cumsum())[words.bounds])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        added_indices = pc.index_in(words, self._added)
        # Replace each added token with an arbitrary one-byte placeholder, whose id is overwritten below.
        pieces = self._split(pc.if_else(added_indices.is_valid(), "!", words))
        content = np.frombuffer(
            "".join(pieces.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        positions = np.flatnonzero(content != ord(" "))
        is_piece_end = content[positions + 1] == ord(" ")
        tokens, token_starts = self._merges.apply(
            self._symbols[is_piece_end.astype(np.intp), content[positions]],
            is_piece_end,
        )
        offsets = np.searchsorted(
            positions[token_starts],
            np.append(0, pc.binary_length(pieces).to_numpy().cumsum()),
        )
        tokens[offsets[np.flatnonzero(added_indices.is_valid())]] = self._added_ids[
            added_indices.drop_null().to_numpy()
        ]
        return tokens, np.diff(offsets)

    def _split(self, words: pa.Array) -> pa.Array:
        """Normalise and pre-tokenize each word, appending a space to every piece.

        Words that do not match `_SAFE_WORD_PATTERN` fall back to the tokenizers library, because their result
        depends on the Unicode version.
        """
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(SPLIT_PATTERN), "removed", invert=True
        )
        needs_fallback = pc.invert(pc.match_substring_regex(words, _SAFE_WORD_PATTERN))
        fallback_pieces = [
            "".join(
                [
                    f"{piece} "
                    for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(word))
                ]
            )
            for word in words.filter(needs_fallback).to_pylist()
        ]
        pieces = pc.utf8_lower(words) if normalize("A") == "a" else words
        pieces = pc.replace_substring_regex(pieces, SPLIT_PATTERN, r"\0 ")
        return pc.replace_with_mask(
            pieces, needs_fallback, pa.array(fallback_pieces, words.type)
        )


def encode(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Tokenize `text` into `token_ids` and `n_tokens`, without truncating, padding or adding special tokens.

    Rows are encoded independently, so row ids may be null or duplicated. Null, empty or blank text has no tokens, and
    a literal special token in the text is encoded as that token. Long texts are encoded in full, one part at a time;
    only a single word has to fit in the working buffers. Invalid UTF-8 bytes are encoded as U+FFFD. Empty input
    returns no rows, and the new columns overwrite existing columns of the same name.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(token_ids=ids, n_tokens=_count_tokens(ids))

    return _apply_arrow_function(
        docs,
        sanitize_utf8("text"),
        encode_batch,
        "token_ids array<int>, n_tokens bigint",
    )


def decode(df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Add `decoded`: the space-separated vocabulary tokens for `token_ids`, including end-of-word suffixes.

    The result is empty for an empty list, and null if the list is null or contains a null or unknown id.
    """
    return _apply_arrow_function(
        df,
        "token_ids",
        lambda ids: to_struct_array(decoded=tokenizer.decode(ids)),
        "decoded string",
    )


def round_trip(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Encode and decode in one step, packing the ids into `packed_ids` as little-endian 32-bit integers."""

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        offsets = 4 * ids.offsets.to_numpy()
        content = ids.values.to_numpy().astype("<u4")
        packed = pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        )
        return to_struct_array(
            packed_ids=packed,
            n_tokens=_count_tokens(ids),
            decoded=tokenizer.decode(ids),
        )

    return _apply_arrow_function(
        docs,
        sanitize_utf8("text"),
        round_trip_batch,
        "packed_ids binary, n_tokens bigint, decoded string",
    )


def _apply_arrow_function(
    df: DataFrame, column: Column | str, function: Callable, schema: str
) -> DataFrame:
    return with_struct_fields(
        df,
        map_slices(
            broadcast_function(df.sparkSession, function), column, schema, _BATCH_BYTES
        ),
    )


def _count_tokens(id_lists: pa.ListArray) -> pa.Array:
    return pc.list_value_length(id_lists).cast(pa.int64())


def _check_supported(config: dict) -> None:
    """Reject configs in which a word's tokens depend on adjacent words, or decoding needs more than a string join."""
    model = config["model"]
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected_split = {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "words split by SPLIT_PATTERN and spelled as bytes": pre_tokenizers[:1]
        == [expected_split]
        and [
            (step["type"], step.get("add_prefix_space")) for step in pre_tokenizers[1:]
        ]
        == [("ByteLevel", False)]
        and not pre_tokenizers[1].get("use_regex", True),
        "no normalizers but NFC, lower case and single spaces": all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, whitespace_normalizer)
            for step in normalizer.get("normalizers", [normalizer])
        ),
        "added tokens that are single words and match verbatim": not any(
            token["normalized"]
            or token["single_word"]
            or _SAFE_BOUNDARY.search(token["content"])
            for token in config["added_tokens"]
        ),
        "no decoder": config["decoder"] is None,
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the tokenizer must have {'; '.join(unmet)}")

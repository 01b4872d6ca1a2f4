"""Detect documents that contain an exact or approximate copy of a benchmark item.

Items are indexed by the hash keys of their CGK embeddings. Documents are scanned without a shuffle: item-sized
windows are embedded the same way, key collisions generate candidates, and exact edit distance verifies them.
A prefilter skips windows that share too few word n-grams with the benchmark to match any item, with no loss of recall.

A benchmark too large for one broadcast is indexed in blocks. The corpus is then prefiltered once against all blocks,
and each block is matched only against the distinct texts that pass.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    size,
    sort_array,
    struct,
)

from crawlframe.llm.batches import (
    BroadcastFunction,
    TokenizedTexts,
    map_slices,
    merge_ranges,
    expand_ranges,
    sanitize_utf8,
    broadcast_function,
    to_utf8_bytes,
)
from crawlframe.llm.cgk import NO_KEY, PADDING, RandomWalks
from crawlframe.llm.frames import (
    join_on_expressions,
    apply_to_columns,
    with_struct_fields,
)
from crawlframe.llm.ngram_screen import NgramPrefilter
from crawlframe.operators.skew import ChunkedWindow, RunningAggregate
from crawlframe.sources.scratch import materialize, release
from crawlframe.sources.tables import repartition_small_scan

_MAX_PIECE_WORDS = 29
_WINDOWS_AT_ONCE = 1024
# The prefilter shared by all blocks uses 32 MB.
_SCREEN_CELL_BITS = 22
_TEXT_DIGEST = "unhex(sha2(text, 256))"

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "[\u00a0«»¡¿\u2000-\u206f\u3000-\u3003\u3008-\u3011！（），：；？]"
# In scripts without spaces between words, each character is tokenized as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_MATCHES_TYPE = "array<struct<partial: boolean, edits: int, item_id: bigint, start: bigint, stop: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "partial": pa.bool_(),
            "edits": pa.int32(),
            **dict.fromkeys(("item_id", "start", "stop"), pa.int64()),
        }
    )
)


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search settings for contamination detection."""

    #: Maximum word-level edit distance, as a fraction of the item's word count. Case and punctuation are ignored.
    max_edit_rate: float = 0.2
    #: Target recall at the maximum edit distance, for each of `cgk.EDIT_PATTERNS`. Recall is higher for closer
    #: passages, and exact matches are always found.
    recall: float = 0.95
    #: If set, item lines with at least this many words are also matched individually, as `partial` matches. This
    #: finds fragments left by line-level cleaning, but also flags instruction prefixes shared by many items.
    min_line_words: int | None = None
    #: Bytes of benchmark text to index and broadcast per block. Affects only the query plan, not the results.
    block_bytes: int = 2 << 20
    seed: int = 0

    def max_edits(self, n_words: int) -> int:
        return math.floor(n_words * self.max_edit_rate + 1e-9)

    def walks(self, n_words: int) -> RandomWalks:
        return RandomWalks.for_recall(
            n_words, self.max_edits(n_words), self.recall, self.seed
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `contaminated` and `matches` columns by searching for the `(item_id, text)` rows of `benchmark`.

    Each match is `(partial, edits, item_id, start, stop)`, where `start` and `stop` are word offsets of a range
    containing the passage. There is one match per item found, sorted with full matches first, then by edit distance
    and id. Every match is verified by exact edit distance.

    Null and empty texts are never flagged, and neither texts nor items are truncated. Items with no words match
    nothing, duplicate items count once, and a null `item_id` is reported as null. The result depends only on the
    text, so document ids may be null or duplicated. Empty input returns no rows, and an empty benchmark flags
    nothing. Existing columns with the same names are overwritten.
    """
    if not 0 <= config.max_edit_rate < 1:
        raise ValueError("max_edit_rate must be at least 0 and below 1")
    blocks = _partition_benchmark(benchmark, config.block_bytes)
    matches = expr(f"CAST(array() AS {_MATCHES_TYPE})")
    if len(blocks) == 1:
        matches = map_slices(
            _build_matcher(blocks[0], config, config.walks),
            sanitize_utf8("text"),
            _MATCHES_TYPE,
        )
    elif blocks:
        docs = join_on_expressions(
            docs, _find_matches_by_digest(docs, blocks, config), digest=_TEXT_DIGEST
        )
        matches = coalesce("matches", matches)
    flagged = with_struct_fields(docs, struct(sort_array(matches).alias("matches")))
    return flagged.withColumn("contaminated", size("matches") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows flagged by `flag_contaminated` and return the rest unchanged."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return flag_contaminated(df, benchmark, config).where("NOT contaminated")

    return apply_to_columns(docs, ["doc_id", "text"], filter_uncontaminated)


def find_closest_passage(item: Sequence[str], words: Sequence[str]) -> tuple[int, int]:
    """Return the edit distance and end offset of the span of `words` closest to `item` (Myers, 1999)."""
    match_masks: dict[str, int] = defaultdict(int)
    for row, word in enumerate(item):
        match_masks[word] |= 1 << row
    last_row = len(item) - 1
    full_mask = (1 << len(item)) - 1
    vert_pos = full_mask
    vert_neg = 0
    edits = len(item)
    best = (edits, 0)
    for stop, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        edits += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        best = min(best, (edits, stop))
    return best


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed `block_bytes` by at most one item."""
    texts = benchmark.where("text != ''").select("item_id", sanitize_utf8("text"))
    items = texts.selectExpr(
        "0 AS suite", "bigint(item_id) AS item_id", "text"
    ).distinct()
    window = ChunkedWindow.of(items, ["suite"], ["item_id", "text"])
    with_offsets = window.with_running(
        offset=RunningAggregate("sum", "octet_length(text)", include_current=False)
    ).rows
    with_blocks = materialize(
        with_offsets.selectExpr("item_id", "text", f"offset DIV {block_bytes} AS block")
    )
    return [
        with_blocks.where(col("block") == row.block)
        for row in with_blocks.select("block").distinct().collect()
    ]


def _build_matcher(
    block: DataFrame, config: SearchConfig, get_walks: Callable[[int], RandomWalks]
) -> BroadcastFunction:
    """Index one benchmark block and broadcast a function that matches texts against it."""
    return broadcast_function(
        block.sparkSession,
        _BlockIndex(
            _BenchmarkPassages(block.toArrow(), config), config, get_walks
        ).matches,
    )


def _find_matches_by_digest(
    docs: DataFrame, blocks: Sequence[DataFrame], config: SearchConfig
) -> DataFrame:
    """Return `(digest, matches)` for each distinct text that matches an item in any block."""
    candidates = materialize(_prefilter_candidates(docs, blocks, config))
    get_walks = cache(config.walks)
    texts = repartition_small_scan(candidates).withColumn("digest", expr(_TEXT_DIGEST))
    block_matches = []
    for block in blocks:
        with closing(_build_matcher(block, config, get_walks)) as matcher:
            match = explode(
                map_slices(matcher, sanitize_utf8("text"), _MATCHES_TYPE)
            ).alias("match")
            block_matches.append(materialize(texts.select("digest", match)))
    release(candidates)
    return (
        reduce(DataFrame.union, block_matches)
        .groupBy("digest")
        .agg(collect_list("match").alias("matches"))
    )


def _prefilter_candidates(
    docs: DataFrame, blocks: Sequence[DataFrame], config: SearchConfig
) -> DataFrame:
    """Return the distinct texts that pass a fixed-size n-gram prefilter built from all blocks."""
    prefilter = NgramPrefilter(_SCREEN_CELL_BITS)
    for block in blocks:
        for length, _, pieces in _BenchmarkPassages(block.toArrow(), config).pieces():
            prefilter.add(pieces, config.max_edits(length))
    is_candidate = broadcast_function(
        docs.sparkSession,
        lambda texts: pa.array(prefilter.passes(_normalize_and_tokenize(texts))),
    )
    return (
        docs.select("text")
        .where(map_slices(is_candidate, sanitize_utf8("text"), "boolean"))
        .distinct()
    )


def _normalize_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _TYPOGRAPHIC_MARKS, " "
    )
    normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    normalized_bytes = [
        text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(normalized)
    ]
    return TokenizedTexts.of(
        pa.array(normalized_bytes, pa.large_binary()).view(pa.large_string())
    )


def _match_sort_key(match: tuple) -> tuple[bool, int, int, int]:
    is_partial, edits, _, start, stop = match
    return is_partial, edits, start - stop, start


class _BenchmarkPassages:
    """Passages to search for from one benchmark block: full items and, optionally, their long lines."""

    def __init__(self, items: pa.Table, config: SearchConfig):
        texts = items["text"].combine_chunks()
        item_lines = pc.split_pattern(texts, "\n")
        lines = item_lines.flatten()
        parents = pc.list_parent_indices(item_lines).to_numpy()
        line_lengths, item_lengths = (
            np.diff(_normalize_and_tokenize(array).bounds) for array in (lines, texts)
        )
        should_index = (line_lengths >= (config.min_line_words or math.inf)) & (
            line_lengths < item_lengths[parents]
        )
        self.item_ids = items["item_id"].to_pylist()
        self.parents = [*range(len(texts)), *parents[should_index].tolist()]
        self.words = _normalize_and_tokenize(
            pa.concat_arrays([texts, lines.filter(should_index)])
        )

    def pieces(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Split passages into pieces and yield `(length, start offsets, word hash matrix)` per piece length.

        Random walks rarely realign on long sequences with many edits, so long passages are indexed in pieces. If a
        passage matches a text within a given edit rate, at least one of its pieces does too.
        """
        starts_by_length: dict[int, list[int]] = defaultdict(list)
        for start, stop in pairwise(self.words.bounds.tolist()):
            boundaries = (
                np.linspace(
                    start, stop, math.ceil((stop - start) / _MAX_PIECE_WORDS) + 1
                )
                .round()
                .astype(int)
            )
            for low, high in pairwise(boundaries.tolist()):
                starts_by_length[high - low].append(low)
        word_hashes = self.words.hashes()
        for length, starts in starts_by_length.items():
            yield length, np.array(starts), word_hashes[
                np.add.outer(starts, np.arange(length))
            ]


class _PieceKeyTable:
    """Sorted lookup table of CGK keys for all pieces of the same length."""

    def __init__(self, starts: np.ndarray, pieces: np.ndarray, walks: RandomWalks):
        self.length, self.walks = pieces.shape[1], walks
        keys = walks.keys(pieces)
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == NO_KEY) :]
        self.keys = keys.ravel()[order]
        self.starts = starts[order // keys.shape[1]].astype(np.int32)

    def collisions(
        self, starts: np.ndarray, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the distinct `(window start, piece start)` pairs that share a key."""
        for offset in range(0, len(starts), _WINDOWS_AT_ONCE):
            batch_starts = starts[offset : offset + _WINDOWS_AT_ONCE]
            positions = batch_starts[:, None] + np.arange(self.length)
            ends = words.bounds[words.owners[batch_starts] + 1]
            keys = self.walks.keys(
                np.where(
                    positions < ends[:, None],
                    word_hashes.take(positions, mode="clip"),
                    PADDING,
                )
            )
            low, high = (
                np.searchsorted(self.keys, keys.ravel(), side)
                for side in ("left", "right")
            )
            entries, probes = expand_ranges(low, high)
            pairs = np.unique(
                batch_starts[probes // keys.shape[1]] << 32 | self.starts[entries]
            )
            yield from zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist())


class _BlockIndex:
    """CGK key index for one benchmark block, with its own n-gram prefilter."""

    def __init__(
        self,
        passages: _BenchmarkPassages,
        config: SearchConfig,
        get_walks: Callable[[int], RandomWalks],
    ):
        self._search = config
        self._passages = passages.words
        self._parents = passages.parents
        self._item_ids = passages.item_ids
        self._screen = NgramPrefilter(
            max(16, len(passages.words.codes).bit_length() + 2)
        )
        self._tables: dict[int, _PieceKeyTable] = {}
        for length, starts, pieces in passages.pieces():
            self._screen.add(pieces, config.max_edits(length))
            self._tables[length] = _PieceKeyTable(starts, pieces, get_walks(length))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the best verified match per benchmark item for each text."""
        words = _normalize_and_tokenize(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for (text_idx, passage_idx), starts in self._candidates(words).items():
            passage = self._passages.between(
                *self._passages.bounds[passage_idx : passage_idx + 2]
            )
            max_edits, (text_start, text_end) = (
                self._search.max_edits(len(passage)),
                words.bounds[text_idx : text_idx + 2].tolist(),
            )
            # Keys can collide even when the window is poorly aligned with the passage, so pad the search region.
            regions = merge_ranges(
                [
                    (
                        max(pos - len(passage), text_start),
                        min(pos + 2 * len(passage) + max_edits, text_end),
                    )
                    for pos in starts
                ]
            )
            edits, stop, low = min(
                (*find_closest_passage(passage, words.between(low, high)), low)
                for low, high in regions
            )
            if edits <= max_edits:
                item_idx = self._parents[passage_idx]
                stop = stop + low - text_start
                match = (
                    passage_idx != item_idx,
                    edits,
                    self._item_ids[item_idx],
                    max(stop - len(passage) - edits, 0),
                    stop,
                )
                best_matches[text_idx][item_idx] = min(
                    match,
                    best_matches[text_idx].get(item_idx, match),
                    key=_match_sort_key,
                )
        return pa.array(
            [list(by_item.values()) for by_item in best_matches], _MATCHES_ARROW_TYPE
        )

    def _candidates(self, words: TokenizedTexts) -> dict[tuple[int, int], list[int]]:
        """Map each `(text index, passage index)` to candidate start offsets inferred from key collisions."""
        word_hashes = words.hashes()
        candidates = defaultdict(list)
        for length, starts in self._screen.windows(words, word_hashes):
            for window_start, piece_start in self._tables[length].collisions(
                starts, words, word_hashes
            ):
                passage_idx = self._passages.owners.item(piece_start)
                offset = piece_start - self._passages.bounds.item(passage_idx)
                candidates[words.owners.item(window_start), passage_idx].append(
                    window_start - offset
                )
        return candidates

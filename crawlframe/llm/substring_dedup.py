"""Exact substring deduplication using Aho-Corasick automata.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects about one position in seven as an anchor, such that
   identical windows share an anchor. Only the text segments around repeated anchors become candidates.
2. Counting the fingerprints of all windows in those segments identifies the repeated passages.
3. Documents are hash-partitioned into shards. Each shard's automaton holds only the passages repeated in that shard,
   so it stays small regardless of the total passage count, and every document is scanned with its shard's automaton.
   A shard with a very long document uses several automata in sequence. The automata compare the actual words, so a
   hash collision cannot cause text to be removed.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from crawlframe.llm.batches import (
    TokenizedTexts,
    split_by_size,
    merge_ranges,
    sanitize_utf8,
    rolling_hashes,
    slice_batches,
    to_utf8_bytes,
)
from crawlframe.llm.frames import DOCUMENT_KEY, prompt_shuffle_cleanup
from crawlframe.operators.skew import skew_join, get_target_parallelism
from crawlframe.sources.scratch import materialize, materialize_with_metrics, release

# Corresponds to about 0.5 MB of text. An automaton uses roughly 80 bytes of memory per byte of passage text.
_ANCHORS_PER_SHARD = 12_000
_MAX_AUTOMATON_BYTES = 1 << 20

# A window's `place` packs its segment ID into the high bits and its offset into the low bits. The last offset is
# left unused so that `place` values from different segments are never consecutive.
_OFFSET_BITS = 8
_MAX_WINDOWS_PER_SEGMENT = (1 << _OFFSET_BITS) - 1

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_RANK = f"{DOCUMENT_KEY['doc_rank']} AS doc_rank"
_DOC = "xxhash64(doc_id, text) AS doc"
_ORDER_COLUMNS = ("doc_rank", "doc", "start")
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_repeated_passages(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove all words in any window of `window_words` words that also occurs earlier in the input.

    Occurrences are ordered by `doc_id`, then by start position. `text` is replaced by the remaining words joined
    with single spaces. Adds `n_words`, `n_removed` and `removed_spans` (half-open ranges of word indices).

    Every row is returned. Null or empty text has no words and becomes an empty string; long text is not truncated.
    Null IDs sort last, different texts with the same ID are ordered deterministically, and rows with the same ID and
    text count as one document and get the same result. Empty input returns no rows, the added columns overwrite any
    with the same name, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    spark, docs = docs.sparkSession, docs.withColumn("text", sanitize_utf8("text"))
    texts = docs.selectExpr(_RANK, _DOC, "text")
    with prompt_shuffle_cleanup(spark):
        anchors, metrics = materialize_with_metrics(
            texts.mapInArrow(
                partial(_select_anchors, window_words),
                "doc bigint, position int, anchor bigint",
            ),
            n_anchors="count(*)",
        )
        n_shards = max(
            math.ceil(metrics["n_anchors"] / _ANCHORS_PER_SHARD),
            8 * get_target_parallelism(spark),
        )
        shard_sql = f"int(pmod(doc, {n_shards})) AS shard"
        segments = _extract_candidate_segments(texts, anchors, window_words).selectExpr(
            "*", shard_sql
        )
        release(anchors)
        passages = materialize(_find_repeated_passages(segments, window_words))

    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in StructType.fromDDL(_RESULT_SCHEMA).names
    ]
    row_struct = struct("*").dropFields("text").alias("row")
    sharded_docs = docs.select(
        *map(expr, (_RANK, _DOC, "text")), row_struct
    ).selectExpr("*", shard_sql)
    shards = sharded_docs.unionByName(passages, allowMissingColumns=True).repartition(
        "shard"
    )
    deduplicated = shards.sortWithinPartitions(
        "shard", col("start").asc_nulls_last()
    ).mapInArrow(
        _scan_shards, StructType.fromDDL(_RESULT_SCHEMA).add(shards.schema["row"])
    )
    return deduplicated.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        *deduplicated.columns[:-1],
    )


def _extract_candidate_segments(
    texts: DataFrame, anchors: DataFrame, window_words: int
) -> DataFrame:
    """Extract segments around repeated anchors, each with its first window's `place`, assigned in corpus order."""
    repeated_anchors = (
        anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    positions = (
        skew_join(anchors, repeated_anchors, "anchor", "left_semi")
        .groupBy("doc")
        .agg(collect_set("position").alias("at"))
    )
    segments = skew_join(texts, materialize(positions), "doc").mapInArrow(
        partial(_slice_segments, window_words),
        "doc_rank bigint, doc bigint, start bigint, text string",
    )
    segments = materialize(segments)
    first_window_id = shiftleft(monotonically_increasing_id(), _OFFSET_BITS)
    sorted_segments = materialize(
        segments.orderBy(*_ORDER_COLUMNS).withColumn("place", first_window_id)
    )
    release(segments)
    return sorted_segments


def _find_repeated_passages(segments: DataFrame, window_words: int) -> DataFrame:
    """Return each repeated passage's `text` and first occurrence, once per `shard` that contains a duplicate."""
    windows = segments.select("place", "shard", "text").mapInArrow(
        partial(_generate_windows, window_words),
        "fingerprint bigint, place bigint, shard int",
    )
    window_counts = windows.groupBy("fingerprint").agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    first_occurrences = materialize(window_counts.where("count > 1").drop("count"))
    duplicate_windows = skew_join(windows, first_occurrences, "fingerprint").where(
        "place > first"
    )
    runs = (
        duplicate_windows.drop("fingerprint")
        .repartition(shiftright("place", _OFFSET_BITS))
        .sortWithinPartitions("place")
        .mapInArrow(
            _merge_consecutive_windows, "shard int, first bigint, n_windows bigint"
        )
        .distinct()
        .selectExpr(
            "*",
            f"first & {_MAX_WINDOWS_PER_SEGMENT} AS offset",
            f"first & ~{_MAX_WINDOWS_PER_SEGMENT} AS place",
        )
    )
    words_sql = (
        f"slice(split(text, ' '), int(offset) + 1, int(n_windows) + {window_words - 1})"
    )
    return skew_join(runs, segments.drop("shard"), "place").selectExpr(
        "shard",
        "doc_rank",
        "doc",
        "start + offset AS start",
        f"array_join({words_sql}, ' ') AS text",
    )


def _get_anchor_length(window_words: int) -> int:
    """Return the anchor length in words. A shorter length yields fewer anchors but more chance matches."""
    return max(1, 2 * window_words // 5)


def _rolling_reduce(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the rolling minimum or maximum over `window_size` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _select_anchors(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the word n-grams that have the minimum hash in at least one window, including ties."""
    anchor_words = _get_anchor_length(window_words)
    n_candidates = window_words - anchor_words + 1
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        if len(words.codes) < window_words:
            continue
        hashes = rolling_hashes(words.hashes(), anchor_words)
        min_hashes = _rolling_reduce(
            np.minimum, hashes, n_candidates
        ) * words.within_text(window_words)
        anchor_idx = np.flatnonzero(
            hashes
            == _rolling_reduce(
                np.maximum, np.pad(min_hashes, n_candidates - 1), n_candidates
            )
        )
        row_idx = words.owners[anchor_idx]
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(row_idx),
                "position": (anchor_idx - words.bounds[row_idx]).astype(np.int32),
                "anchor": hashes[anchor_idx].view(np.int64),
            }
        )


def _slice_segments(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield overlapping segments of bounded length that cover every window containing a repeated anchor."""
    lookback = window_words - _get_anchor_length(window_words)

    def iter_segments(
        doc_rank: int, doc: int, text: str, at: list[int]
    ) -> Iterator[dict]:
        words = text.encode().split()
        n_windows = len(words) - window_words + 1
        for first, stop in merge_ranges(
            [
                (max(position - lookback, 0), min(position + 1, n_windows))
                for position in at
            ]
        ):
            for start in range(first, stop, _MAX_WINDOWS_PER_SEGMENT):
                segment = words[
                    start : min(start + _MAX_WINDOWS_PER_SEGMENT, stop)
                    + window_words
                    - 1
                ]
                yield {
                    "doc_rank": doc_rank,
                    "doc": doc,
                    "start": start,
                    "text": b" ".join(segment).decode(),
                }

    for batch in slice_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [segment for row in batch.to_pylist() for segment in iter_segments(**row)]
        )


def _generate_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        starts = np.flatnonzero(words.within_text(window_words))
        row_idx = words.owners[starts]
        yield pa.record_batch(
            {
                "fingerprint": rolling_hashes(words.hashes(), window_words)[
                    starts
                ].view(np.int64),
                "place": (batch["place"].to_numpy() - words.bounds[:-1])[row_idx]
                + starts,
                "shard": batch["shard"].take(row_idx),
            }
        )


def _merge_consecutive_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive duplicate windows whose first occurrences are also consecutive."""
    for batch in batches:
        window_ids = batch["place"].to_numpy()
        first_ids = batch["first"].to_numpy()
        starts = np.flatnonzero(
            (np.diff(window_ids, prepend=-2) != 1)
            | (np.diff(first_ids, prepend=-2) != 1)
        )
        runs = batch.select(["shard", "first"]).take(starts)
        yield runs.append_column(
            "n_windows", pa.array(np.diff(starts, append=len(window_ids)))
        )


def _scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove duplicate passages from each shard's documents.

    Input must be sorted by shard, with passages (non-null `start`) before documents.
    """
    current_shard, passages = None, None
    for batch in slice_batches(batches):
        columns = [batch[name].to_pylist() for name in ("shard", *_ORDER_COLUMNS)]
        results = []
        for shard, shard_rows in groupby(
            zip(*columns, to_utf8_bytes(batch["text"])), itemgetter(0)
        ):
            if shard != current_shard:
                current_shard, passages = shard, _ShardPassages()
            documents = []
            for _, *sort_key, text in shard_rows:
                if sort_key[-1] is None:
                    documents.append(
                        (
                            _to_padded_text(
                                re.sub(
                                    b"  +",
                                    b" ",
                                    text.translate(_WHITESPACE_TO_SPACE).strip(),
                                )
                            ),
                            sort_key,
                            [],
                        )
                    )
                else:
                    passages.add(text, sort_key)
            for automaton in passages.automata() if documents else ():
                for padded_text, sort_key, spans in documents:
                    spans += _find_duplicate_spans(
                        padded_text, sort_key[:-1], automaton
                    )
            results += [
                _remove_spans(padded_text, merge_ranges(spans))
                for padded_text, _, spans in documents
            ]
        if results:
            deduplicated_texts, n_words, n_removed, removed_spans = map(
                list, zip(*results)
            )
            yield pa.record_batch(
                {
                    "text": pa.array(deduplicated_texts, batch["text"].type),
                    "n_words": n_words,
                    "n_removed": n_removed,
                    "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
                    "row": batch["row"].filter(batch["start"].is_null()),
                }
            )


class _ShardPassages:
    """Index of a shard's repeated passages, storing each one's first occurrence and word count."""

    def __init__(self) -> None:
        self._entries: dict[str, tuple[list[int], int]] = {}
        self._automaton = ahocorasick.Automaton()
        self._compiled = None

    def add(self, text: bytes, first_occurrence: list[int]) -> None:
        pattern = _to_padded_text(text)
        entry = (first_occurrence, text.count(b" ") + 1)
        self._entries[pattern] = min(entry, self._entries.get(pattern, entry))

    def automata(self) -> Iterator[ahocorasick.Automaton]:
        """Yield size-bounded automata that together cover all passages. Each is valid only until the next iteration."""
        patterns = list(self._entries)
        for chunk in split_by_size(
            np.array([len(pattern) for pattern in patterns], np.int64),
            _MAX_AUTOMATON_BYTES,
        ):
            if chunk != self._compiled:
                self._automaton.clear()
                for pattern in patterns[chunk]:
                    self._automaton.add_word(pattern, self._entries[pattern])
                self._automaton.make_automaton()
                self._compiled = chunk
            yield self._automaton


def _find_duplicate_spans(
    padded_text: str, doc_key: list[int], automaton: ahocorasick.Automaton
) -> list[tuple[int, int]]:
    """Return the word ranges that match a passage with an earlier first occurrence."""
    spans, stop, prev_end = [], 0, 0
    for end, (first_occurrence, n_words) in automaton.iter(padded_text):
        stop = stop + padded_text.count(" ", prev_end, end)
        prev_end = end
        start = stop - n_words
        # Matches are ordered by end position, so overlapping spans can be merged in a single pass.
        if first_occurrence < [*doc_key, start]:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, stop))
    return spans


def _remove_spans(padded_text: str, spans: list[tuple[int, int]]) -> tuple:
    content = padded_text.encode("latin-1")
    text = content[1:-1]
    n_words = content.count(b" ") - 1 if len(content) > 2 else 0
    if spans:
        space_offsets = np.flatnonzero(np.frombuffer(content, np.uint8) == ord(" "))
        gaps = pairwise([(0, 0), *spans, (n_words, n_words)])
        text = b"".join(
            content[space_offsets[start] : space_offsets[stop]]
            for (_, start), (stop, _) in gaps
        )[1:]
    return text, n_words, sum(stop - start for start, stop in spans), spans


def _to_padded_text(text: bytes) -> str:
    """Decode to one character per byte and pad both ends with a space so that only whole words match."""
    return f" {text.decode('latin-1')} "

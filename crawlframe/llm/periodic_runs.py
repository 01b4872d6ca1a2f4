"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

In a run of period q, at least q consecutive words equal the word q positions later. It is therefore enough to check
every q-th position for each q, a harmonic grid of about n log n candidates. Each candidate is extended in both
directions with two exact longest common extension queries on the text's run-length grammar. Texts are processed
within their input partitions, without a shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crawlframe.llm.batches import (
    TokenizedTexts,
    range_coverage_mask,
    split_by_size,
    map_slices,
    expand_ranges,
    sanitize_utf8,
    to_struct_array,
)
from crawlframe.llm.frames import with_struct_fields
from crawlframe.llm.recompression import Grammar

_CANDIDATES_PER_BATCH = 1 << 18
_RESULT_SCHEMA = (
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, n_dropped bigint, "
    "collapsed string"
)


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add `runs`, `n_words`, `n_dropped` and `collapsed`, the text with every run truncated to its first period.

    A run is `(start, length, period)`, measured in words with a zero-based start. It is a maximal periodic span that
    is at least twice as long as its smallest period and has at least `min_words` words. Runs may overlap or nest,
    and are sorted by start, then period. `collapsed` drops every word that falls after the first period of a run
    containing it, and joins the remaining words with single spaces.

    Words are split on ASCII whitespace and compared exactly; invalid UTF-8 bytes are treated as U+FFFD. Null or empty
    texts have no runs and collapse to the empty string. Long texts are searched in full for all periods, using
    about 100 bytes per word. Rows are processed independently, so ids may be null or duplicated. Empty input returns
    no rows, and the added columns overwrite existing columns of the same name.
    """
    return with_struct_fields(
        docs,
        map_slices(
            partial(describe_runs, min_words=min_words),
            sanitize_utf8("text"),
            _RESULT_SCHEMA,
        ),
    )


def describe_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    """Compute the `find_runs` output columns for a batch of texts."""
    words = TokenizedTexts.of(texts)
    starts, stops, periods = _compute_runs(words, min_words)
    runs = to_struct_array(
        start=starts - words.bounds[words.owners[starts]],
        length=stops - starts,
        period=periods,
    )
    kept_idx = np.flatnonzero(
        ~range_coverage_mask(starts + periods, stops, len(words.codes))
    )
    kept_offsets = np.searchsorted(kept_idx, words.bounds)
    kept_words = pa.ListArray.from_arrays(
        kept_offsets, words.vocabulary.cast(pa.string()).take(words.codes[kept_idx])
    )
    return to_struct_array(
        runs=pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), runs),
        n_words=np.diff(words.bounds),
        n_dropped=np.diff(words.bounds - kept_offsets),
        collapsed=pc.binary_join(kept_words, " "),
    )


def _compute_runs(words: TokenizedTexts, min_words: int) -> np.ndarray:
    """Return the starts, stops and periods of all runs, sorted by start, then period. Positions index into `words`."""
    # Surround each text with unique sentinels so that extensions cannot cross text boundaries.
    sentinels = len(words.vocabulary) + np.arange(len(words.bounds))
    grammar = Grammar.of(np.insert(words.codes, words.bounds, sentinels))
    runs = np.empty((3, 0), np.int64)
    for positions, periods in _candidates(words, min_words):
        padded_positions = positions + words.owners[positions] + 1
        starts = positions - grammar.agree_before(
            padded_positions, padded_positions + periods
        )
        stops = (
            positions
            + periods
            + grammar.agree_from(padded_positions, padded_positions + periods)
        )
        is_run = stops - starts >= np.maximum(min_words, 2 * periods)
        if is_run.any():
            runs = _deduplicate_runs(
                np.hstack([runs, np.stack([starts, stops, periods])[:, is_run]])
            )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _candidates(
    words: TokenizedTexts, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of the grid positions and periods at which a word equals the word one period later."""
    sizes = np.diff(words.bounds)
    all_periods, text_ids = expand_ranges(
        np.ones_like(sizes), np.where(sizes >= min_words, sizes // 2, 0) + 1
    )
    for batch in split_by_size(sizes[text_ids] // all_periods, _CANDIDATES_PER_BATCH):
        periods = all_periods[batch]
        text_starts = words.bounds[text_ids[batch]]
        # Short periods need more repetitions to reach `min_words`, so they can use a larger stride.
        strides = np.maximum(periods, min_words - periods)
        steps, grid_ids = expand_ranges(
            np.zeros_like(periods),
            (sizes[text_ids[batch]] - periods - 1) // strides + 1,
        )
        positions = text_starts[grid_ids] + steps * strides[grid_ids]
        periods = periods[grid_ids]
        matches = np.flatnonzero(
            words.codes[positions] == words.codes[positions + periods]
        )
        yield positions[matches], periods[matches]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span. Multiples of a run's period yield the same span (Fine and Wilf, 1965)."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]

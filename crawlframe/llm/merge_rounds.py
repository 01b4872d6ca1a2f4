"""Vectorized BPE merges over a batch of words.

The symbols of all words are concatenated into one array. In each round, every word merges the occurrences of its
lowest-rank pair, and only the pairs adjacent to a merge are looked up again, by binary search over the sorted pair
keys. Words with no remaining merges are dropped from the array.
"""

from collections.abc import Sequence

import numpy as np

from crawlframe.llm.batches import expand_ranges

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Merge rules `(left, right, merged)` over token ids, in rank order. A token spans at most `reach` symbols."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], reach: int):
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        creation_ranks = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(creation_ranks, merged, np.arange(len(merged)))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge must come after those that make its two tokens")
        keys = left << 32 | right
        order = np.argsort(keys)
        # Append a sentinel greater than any pair key so that every binary search stays in bounds.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._reach = reach

    def apply(
        self, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the words delimited by `is_word_end` and return the tokens and their start offsets in `symbols`."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, is_word_end, offsets = (
            symbols.astype(np.int32),
            is_word_end.copy(),
            np.arange(len(symbols), dtype=np.int32),
        )
        ranks = self._pair_ranks(symbols, is_word_end, offsets)
        while len(symbols):
            min_ranks, is_active = self._lowest_ranks(ranks, is_word_end)
            tokens[offsets[~is_active]] = symbols[~is_active]
            pair_starts = _leftmost_pairs(ranks, min_ranks)
            symbols[pair_starts], is_word_end[pair_starts] = (
                self._merged[ranks[pair_starts]],
                is_word_end[pair_starts + 1],
            )
            ranks[pair_starts], is_active[pair_starts + 1] = -1, False
            active_indices = np.flatnonzero(is_active)
            symbols, is_word_end, offsets, ranks = (
                values.take(active_indices)
                for values in (symbols, is_word_end, offsets, ranks)
            )
            merged_indices = np.flatnonzero(ranks < 0)
            stale_indices = np.concatenate(
                [merged_indices, merged_indices[merged_indices > 0] - 1]
            )
            ranks[stale_indices] = self._pair_ranks(symbols, is_word_end, stale_indices)
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], positions

    def _pair_ranks(
        self, symbols: np.ndarray, is_word_end: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        keys = symbols[starts].astype(np.int64) << 32 | symbols.take(
            starts + 1, mode="clip"
        )
        key_indices = np.searchsorted(self._keys, keys)
        return np.where(
            (self._keys[key_indices] == keys) & ~is_word_end[starts],
            self._ranks[key_indices],
            _NO_MERGE,
        )

    def _lowest_ranks(
        self, ranks: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the minimum nearby rank in its word and whether the word has any merges left.

        A pair can only be invalidated by a lower-rank merge within `reach`. Distant chunks of a very long word can
        therefore merge in parallel, so it needs barely more rounds than a short word.
        """
        word_ends = np.flatnonzero(is_word_end) + 1
        word_lengths = np.diff(word_ends, prepend=0)
        chunk_numbers, word_indices = expand_ranges(
            np.zeros_like(word_lengths), -(-word_lengths // self._reach)
        )
        chunk_starts = (word_ends - word_lengths)[
            word_indices
        ] + chunk_numbers * self._reach
        chunk_min_ranks = np.minimum.reduceat(ranks, chunk_starts)
        min_ranks = chunk_min_ranks.copy()
        continuation_chunks = np.flatnonzero(chunk_numbers)
        min_ranks[continuation_chunks] = np.minimum(
            min_ranks[continuation_chunks], chunk_min_ranks[continuation_chunks - 1]
        )
        min_ranks[continuation_chunks - 1] = np.minimum(
            min_ranks[continuation_chunks - 1], chunk_min_ranks[continuation_chunks]
        )
        is_active = (
            np.minimum.reduceat(chunk_min_ranks, np.flatnonzero(chunk_numbers == 0))
            != _NO_MERGE
        )
        return np.repeat(
            min_ranks, np.diff(chunk_starts, append=len(ranks))
        ), np.repeat(is_active, word_lengths)


def _leftmost_pairs(ranks: np.ndarray, min_ranks: np.ndarray) -> np.ndarray:
    """Return the minimum-rank pair indices. Where pairs overlap, as in `aaaa`, take every other one from the left."""
    candidates = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE))
    run_starts = np.maximum.accumulate(
        np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
    )
    # Skip runs whose left end is deferred to a later round, because the parity of their pairs is not yet known.
    includes_run_start = (run_starts == 0) | (
        ranks[run_starts - 1] != ranks[run_starts]
    )
    return candidates[includes_run_start & ((candidates - run_starts) & 1 == 0)]

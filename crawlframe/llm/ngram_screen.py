"""An edit distance prefilter with no false negatives, based on the n-gram count lemma (Jokinen and Ukkonen, 1991).

An edit changes at most n of a pattern's word n-grams. A window that shares too few n-grams with the indexed patterns
of its length therefore cannot be a near match for any of them.
"""

from collections.abc import Iterator

import numpy as np

from crawlframe.llm.batches import TokenizedTexts, expand_ranges, rolling_hashes

#: Maximum pattern length in words. The bitmask of pattern lengths must fit in a 64-bit integer.
MAX_PIECE_LENGTH = 64


class NgramPrefilter:
    """Maps each n-gram hash to a bitmask of the lengths of the patterns that may contain it.

    Uses `8 << cell_bits` bytes regardless of the number of patterns. A saturated table only yields more false positives.
    """

    def __init__(self, cell_bits: int):
        self._shift = 64 - cell_bits
        self._lengths = np.zeros(1 << cell_bits, np.uint64)
        # Pattern length -> (n-gram size in words, minimum n-grams left unchanged by the maximum number of edits).
        self._demands: dict[int, tuple[int, int]] = {}

    def add(self, patterns: np.ndarray, max_edits: int) -> None:
        """Index `patterns`, a matrix of word hashes, so that any window within `max_edits` of a row passes."""
        length = patterns.shape[1]
        ngram_size = min(3, length // (max_edits + 1))
        self._demands[length] = ngram_size, length + 1 - ngram_size * (max_edits + 1)
        self._lengths[self._cells(patterns.T, ngram_size)] |= np.uint64(1 << length - 1)

    def windows(
        self, words: TokenizedTexts, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each pattern length with the start offsets of its candidate windows in `words`."""
        matches_by_size = {}
        for ngram_size in {size for size, _ in self._demands.values()}:
            length_masks = self._lengths.take(self._cells(word_hashes, ngram_size))
            positions = np.flatnonzero(
                (length_masks != 0) & words.within_text(ngram_size)
            )
            matches_by_size[ngram_size] = positions, length_masks[positions]
        for length, (ngram_size, min_ngrams) in self._demands.items():
            positions, length_masks = matches_by_size[ngram_size]
            hits = positions[length_masks & np.uint64(1 << length - 1) != 0]
            last_hits = hits[min_ngrams - 1 :]
            first_hits = hits[: len(last_hits)]
            min_starts = np.maximum(
                last_hits - (length - ngram_size), words.bounds[words.owners[last_hits]]
            )
            fits_in_window = min_starts <= first_hits
            yield length, np.unique(
                expand_ranges(
                    min_starts[fits_in_window], first_hits[fits_in_window] + 1
                )[0]
            )

    def passes(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the texts that have at least one candidate window."""
        has_candidate = np.zeros(len(words.bounds) - 1, bool)
        for _, starts in self.windows(words, words.hashes()):
            has_candidate[words.owners[starts]] = True
        return has_candidate

    def _cells(self, word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        return (rolling_hashes(word_hashes, ngram_size) >> self._shift).view(np.int64)

"""Run-length grammar construction by recompression (Jeż, 2015), with longest common extension (LCE) queries (I, 2017).

Block compression replaces each run of one symbol with a new symbol. Pair compression partitions the alphabet into left
and right symbols and replaces each adjacent left-right pair. The two phases alternate, so equal substrings compress
to the same symbols except for a few at their boundaries. An LCE query therefore takes a logarithmic number of
steps. Symbol IDs are assigned per production rule rather than by hashing, so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _DerivationView:
    """Lookup arrays for traversing the derivation tree in one direction."""

    step: int
    #: Per position, the largest symbol starting there and the number of consecutive copies remaining in its block.
    largest: np.ndarray
    copies: np.ndarray
    #: Per symbol, its first child in the traversal direction.
    child: np.ndarray


@dataclass(frozen=True)
class Grammar:
    """Run-length grammar of `sequence`. A symbol's ID is always greater than the IDs of its children."""

    sequence: np.ndarray
    #: Per symbol, the number of terminals it expands to.
    lengths: np.ndarray
    #: Per symbol, the repeat count of a block's child; 1 for non-block symbols.
    powers: np.ndarray
    forward: _DerivationView
    backward: _DerivationView

    @classmethod
    def of(cls, sequence: np.ndarray) -> Grammar:
        """Build a grammar from small non-negative integers. The first and last values must be unique sentinels."""
        builder = _GrammarBuilder(sequence)
        rng = np.random.default_rng(0)
        while builder.has_repeats():
            builder.compress_blocks()
            builder.compress_pairs(rng)
        return cls(
            sequence, builder.lengths, builder.powers, builder.forward, builder.backward
        )

    def agree_from(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        return self._extend(self.forward, left, right)

    def agree_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix ending just before each pair of distinct positions."""
        return self._extend(self.backward, left - 1, right - 1)

    def _extend(
        self, view: _DerivationView, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        lce = np.zeros(len(left), np.int64)
        query_ids = np.arange(len(left))
        positions = np.stack([left, right])
        while True:
            active = np.flatnonzero(np.equal(*self.sequence[positions]))
            if not len(active):
                return lce
            query_ids = query_ids[active]
            positions = positions[:, active]
            match_lengths = self._common_span(view, positions)
            lce[query_ids] += match_lengths
            positions += view.step * match_lengths

    def _common_span(self, view: _DerivationView, positions: np.ndarray) -> np.ndarray:
        """Return the expanded length of the largest symbol starting at both positions, including shared repeats."""
        symbols = view.largest[positions]
        copies = view.copies[positions]
        mismatched = np.arange(positions.shape[1])
        while len(mismatched := mismatched[np.not_equal(*symbols[:, mismatched])]):
            larger_idx = np.less(*symbols[:, mismatched]).astype(np.intp), mismatched
            copies[larger_idx] = self.powers[symbols[larger_idx]]
            symbols[larger_idx] = view.child[symbols[larger_idx]]
        return self.lengths[symbols[0]] * copies.min(axis=0)


class _GrammarBuilder:
    """Tracks the production rules, the partially compressed sequence and each symbol's original start position."""

    def __init__(self, sequence: np.ndarray):
        self._symbols = sequence.astype(np.int32)
        self._starts = np.arange(len(sequence), dtype=np.int32)
        self._n_symbols = int(sequence.max()) + 1
        # Every new symbol shortens the sequence, so the input length bounds the number of new symbols.
        capacity = self._n_symbols + len(sequence)
        self.lengths = np.ones(capacity, np.int32)
        self.powers = np.ones(capacity, np.int32)
        self.forward, self.backward = (
            _DerivationView(
                step,
                self._symbols.copy(),
                np.ones(len(sequence), np.int32),
                np.zeros(capacity, np.int32),
            )
            for step in (1, -1)
        )

    def has_repeats(self) -> bool:
        """Return whether any symbol repeats. Once all are unique, further compression cannot help LCE queries."""
        return bool((np.diff(np.sort(self._symbols)) == 0).any())

    def compress_blocks(self) -> None:
        repeat_idx = np.flatnonzero(self._symbols[1:] == self._symbols[:-1]) + 1
        run_offsets = np.flatnonzero(np.diff(repeat_idx, prepend=-1) > 1)
        head_idx = repeat_idx[run_offsets] - 1
        powers = np.diff(run_offsets, append=len(repeat_idx)) + 1
        n_before = repeat_idx - np.repeat(head_idx, powers - 1)
        self.forward.copies[self._starts[repeat_idx]] = (
            np.repeat(powers, powers - 1) - n_before
        )
        self.backward.copies[self._starts[repeat_idx] - 1] = n_before
        children = self._symbols[head_idx]
        blocks = self._name(children, powers)
        self.powers[blocks], self.lengths[blocks] = (
            powers,
            powers * self.lengths[children],
        )
        self._replace(head_idx, repeat_idx, blocks, children, children)

    def compress_pairs(self, rng: np.random.Generator) -> None:
        """Merge left-right pairs under a random alphabet partition, covering a quarter of adjacent pairs on average."""
        factor, offset = rng.integers(0, 2**64, 2, np.uint64)
        is_left = (self._symbols.astype(np.uint64) * factor + offset).view(np.int64) < 0
        head_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left = self._symbols[head_idx]
        right = self._symbols[head_idx + 1]
        pairs = self._name(left, right)
        self.lengths[pairs] = self.lengths[left] + self.lengths[right]
        self._replace(head_idx, head_idx + 1, pairs, left, right)

    def _name(self, rhs_first: np.ndarray, rhs_second: np.ndarray) -> np.ndarray:
        """Assign a new symbol ID to each distinct right-hand side."""
        rules, rule_idx = np.unique(
            rhs_first.astype(np.int64) << 32 | rhs_second, return_inverse=True
        )
        self._n_symbols += len(rules)
        return rule_idx + (self._n_symbols - len(rules))

    def _replace(
        self,
        head_idx: np.ndarray,
        tail_idx: np.ndarray,
        new_symbols: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> None:
        """Replace the child symbols at `head_idx` and `tail_idx` with `new_symbols`."""
        starts = self._starts[head_idx]
        ends = starts + self.lengths[new_symbols] - 1
        for view, positions, children in (
            (self.forward, starts, left),
            (self.backward, ends, right),
        ):
            view.largest[positions], view.copies[positions], view.child[new_symbols] = (
                new_symbols,
                1,
                children,
            )
        self._symbols[head_idx] = new_symbols
        self._symbols, self._starts = np.delete(self._symbols, tail_idx), np.delete(
            self._starts, tail_idx
        )

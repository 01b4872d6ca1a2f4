"""Locality-sensitive hashing (LSH) for edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence. Each step copies the
current symbol and advances based on a random bit determined by the step and the symbol. Two walks diverge after an
edit but stay aligned once they resynchronize, so a small edit distance tends to give a small Hamming distance.
Sampling coordinates of the embedding then gives keys on which similar sequences tend to collide. Edits that all shift
in the same direction delay resynchronization, so each key samples one short window and only needs alignment there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

#: Pads a sequence past the end of its text. A walk never advances past this symbol.
PADDING = np.uint64(0)
#: Sentinel for a key sampled beyond the end of its sequence. It never counts as a match.
NO_KEY = np.uint64(0)

#: Edit patterns that must each meet the target recall, as (possible shifts per edit, whether edits are contiguous).
EDIT_PATTERNS = {
    "mixed": ((-1, 0, 1), False),
    "substitutions": ((0,), False),
    "insertions": ((-1,), False),
    "deletions": ((1,), False),
    "phrase replaced": ((0,), True),
    "phrase inserted": ((-1,), True),
    "phrase deleted": ((1,), True),
}

_KEYS_PER_WALK = 6
_SAMPLES_PER_KEY = 4
_STEPS_PER_KEY = 16
_WALKS_PER_DRAW = 4
_MAX_DRAWS = 64
_TRIALS = 400
_COORDINATES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RandomWalks:
    """CGK random walks and their sampled coordinates, for sequences of a fixed length."""

    #: Multipliers indexed by (step, walk). The top bit of the product with a symbol decides whether to advance.
    coins: np.ndarray
    #: Sampled steps, indexed by (walk, key, sample).
    sampled: np.ndarray
    #: Hash multipliers that combine samples into keys, indexed by (walk, key, sample).
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> RandomWalks:
        """Generate walks with evenly spaced key windows. Traversing a sequence takes about two steps per symbol."""
        n_steps = 2 * length
        shape = (n_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        window_size = min(_STEPS_PER_KEY, n_steps)
        offsets = (
            (np.arange(_SAMPLES_PER_KEY) + rng.random(shape))
            * window_size
            / _SAMPLES_PER_KEY
        )
        sampled_steps = (
            np.linspace(0, n_steps - window_size, _KEYS_PER_WALK)[:, None] + offsets
        )
        return cls(
            _random_odd_integers(rng, (n_steps, n_walks)),
            sampled_steps.astype(np.intp),
            _random_odd_integers(rng, shape),
        )

    @classmethod
    def for_recall(
        cls, length: int, max_edits: int, recall: float, seed: int = 0
    ) -> RandomWalks:
        """Generate enough walks for a sequence and a copy with `max_edits` edits to share a key with probability `recall`.

        The theoretical bounds are too loose to be useful, so recall is estimated on random sequences. Each of the
        `EDIT_PATTERNS` must meet the target individually, with a margin of two standard errors.
        """
        rng = np.random.default_rng([seed, length])
        sequences = _random_odd_integers(
            rng, (len(EDIT_PATTERNS), _TRIALS, length + max_edits)
        )
        edited = [
            _apply_random_edits(rows, max_edits, *pattern, rng)
            for rows, pattern in zip(sequences, EDIT_PATTERNS.values())
        ]
        originals = np.vstack(sequences)[:, :length]
        copies = np.vstack(edited)[:, :length]
        recall_threshold = min(
            1.0, recall + 2 * math.sqrt(recall * (1 - recall) / _TRIALS)
        )
        draws, unmatched = [], np.arange(len(originals))
        for _ in range(_MAX_DRAWS):
            walks = cls.draw(length, _WALKS_PER_DRAW, rng)
            draws.append((walks.coins, walks.sampled, walks.weights))
            keys = walks.keys(originals[unmatched])
            unmatched = unmatched[
                ((keys != walks.keys(copies[unmatched])) | (keys == NO_KEY)).all(axis=1)
            ]
            if (
                1 - np.bincount(unmatched // _TRIALS).max(initial=0) / _TRIALS
                >= recall_threshold
            ):
                multipliers, sampled_steps, weights = zip(*draws)
                return cls(
                    np.hstack(multipliers), np.vstack(sampled_steps), np.vstack(weights)
                )
        raise ValueError(
            f"recall {recall} is out of reach for {max_edits} edits in {length} symbols"
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Embed each row of a matrix of 64-bit symbols. The result is indexed by (step, walk, row)."""
        n_rows, length = sequences.shape
        symbols = np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
        positions = np.tile(np.arange(n_rows) * (length + 1), (self.coins.shape[1], 1))
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint64)
        for step_symbols, multipliers in zip(embeddings, self.coins):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += ((step_symbols * multipliers[:, None]) >> 63).view(np.int64)
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit LSH keys for each row of a symbol matrix."""
        walk_indices = np.arange(self.coins.shape[1])[:, None, None]
        n_batches = math.ceil(len(sequences) * self.coins.size / _COORDINATES_PER_BATCH)
        keys = []
        for batch in np.array_split(sequences, n_batches):
            samples = self.embed(batch)[self.sampled, walk_indices]
            # Always keep each walk's first key, so identical sequences are guaranteed to share one.
            is_past_end = (samples[:, :, -2] == PADDING) & (
                np.arange(_KEYS_PER_WALK) > 0
            )[:, None]
            batch_keys = np.where(
                is_past_end,
                NO_KEY,
                (samples * self.weights[..., None]).sum(axis=2) | np.uint64(1),
            )
            keys.append(batch_keys.reshape(-1, len(batch)).T)
        return np.concatenate(keys)


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | np.uint64(1)


def _apply_random_edits(
    rows: np.ndarray,
    n_edits: int,
    shifts: tuple[int, ...],
    contiguous: bool,
    rng: np.random.Generator,
) -> np.ndarray:
    """Apply random insertions (shift -1), substitutions (0) or deletions (1) before each row's last `n_edits` symbols."""
    columns = np.arange(rows.shape[1])
    length = np.full((len(rows), 1), rows.shape[1] - n_edits)
    edit_pos = rng.integers(length - n_edits + 1)
    for _ in range(n_edits):
        edit_pos = edit_pos if contiguous else rng.integers(length)
        shift = rng.choice(shifts, (len(rows), 1))
        shifted = np.take_along_axis(
            rows, (columns + shift * (columns >= edit_pos)).clip(0, columns[-1]), axis=1
        )
        rows = np.where(
            (columns == edit_pos) & (shift < 1),
            _random_odd_integers(rng, edit_pos.shape),
            shifted,
        )
        edit_pos = edit_pos + (shift < 1)
        length = length - shift
    return rows

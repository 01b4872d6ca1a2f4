"""Minimal perfect hashing of 128-bit digests with multilevel bitmaps (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level hashes the unassigned digests into a bitmap and sets the bits of those that do not collide.
A digest's slot is the rank of its bit (the number of set bits before it), so n digests map exactly to slots 0 to n - 1.
"""

import numpy as np

from crawlframe.llm.batches import HASH_MULTIPLIERS

_CELLS_PER_DIGEST = 2
_MAX_LEVELS = 200


class PerfectHash:
    """A mapping from distinct digests to slots. Each digest is a row of a matrix with two 64-bit columns."""

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        unassigned = digests
        while len(unassigned):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError("the digests are not distinct")
            n_cells = _CELLS_PER_DIGEST * len(unassigned)
            cells = _cells(unassigned, len(self._levels), n_cells)
            bitmap = np.bincount(cells, minlength=n_cells) == 1
            self._levels.append(
                (bitmap, np.cumsum(bitmap) + (len(digests) - len(unassigned) - 1))
            )
            unassigned = unassigned[~bitmap[cells]]
        #: Digests indexed by slot.
        self.digests = np.empty_like(digests)
        self.digests[self._unverified_slots(digests)] = digests

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Raise `KeyError` for an unknown digest, which could map to another's slot."""
        slots = self._unverified_slots(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots

    def _unverified_slots(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        unassigned = np.arange(len(digests))
        for level, (bitmap, ranks) in enumerate(self._levels):
            cells = _cells(digests[unassigned], level, len(bitmap))
            is_assigned = bitmap[cells]
            slots[unassigned[is_assigned]], unassigned = (
                ranks[cells[is_assigned]],
                unassigned[~is_assigned],
            )
        return slots


def _cells(digests: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    hashes = np.full(len(digests), level + 1, np.uint64) * HASH_MULTIPLIERS[0]
    for half, multiplier in zip(digests.T, HASH_MULTIPLIERS[1:]):
        hashes = (hashes ^ half) * multiplier
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIERS[0]
    return ((hashes >> 16) % np.uint64(n_cells)).view(np.int64)

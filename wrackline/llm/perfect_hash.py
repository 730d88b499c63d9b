"""A minimal perfect hash function for fixed-width digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bitmap. Keys without a collision set their bit, and colliding keys are rehashed
into a smaller bitmap at the next level. A key's slot is the number of set bits before its own, so ``n``
keys map exactly to slots 0 to ``n - 1``, using about 3.3 bits per key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wrackline.llm.arrays import mix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A perfect hash stored as concatenated per-level bitmaps and their sizes. Keys are rows of 64-bit words."""

    bits: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        levels: list[np.ndarray] = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            np.concatenate([np.zeros(0, bool), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys also map to a slot, so callers must check the stored key."""
        ranks = np.cumsum(self.bits, dtype=np.int64) - 1
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.sizes):
            positions = offset + _hash_to_slots(keys[pending], level, size)
            is_set = self.bits[positions]
            slots[pending[is_set]] = ranks[positions[is_set]]
            pending, offset = pending[~is_set], offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level, np.uint64))
    for words in keys.T:
        hashes = mix64(hashes ^ words)
    return (hashes % np.uint64(size)).view(np.int64)

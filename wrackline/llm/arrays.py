"""Hashing and bookkeeping on the NumPy arrays that tasks work with.

Lists of lists are kept flat, with *bounds*: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator. All three are odd.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit of the result depends on all of theirs."""
    mixed = values.view(np.uint64) + np.uint64(GOLDEN)
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of lists of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_parent_indices(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The list that each place falls in."""
    return np.searchsorted(bounds, places, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``sizes`` numbers from ``starts``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list of integers, modulo 2⁶⁴. An empty list gives 0."""
    return np.diff(sizes_to_offsets(values)[bounds])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


class RollingHash:
    """Rabin-Karp hashes of the stretches of a sequence: polynomials in an odd ``base``, modulo 2⁶⁴.

    Each is the difference of two prefix sums, so it costs the same whatever its length.
    """

    def __init__(self, values: np.ndarray, base: int = GOLDEN):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self._sums[1:])
        self._rewind = _powers(pow(base, -1, 1 << 64), len(values)) * np.uint64(base)

    def at(self, starts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        """The hashes of the stretches of ``widths`` values from ``starts``."""
        return (self._sums[starts + widths] - self._sums[starts]) * self._rewind[starts]

    def everywhere(self, width: int) -> np.ndarray:
        """The hashes of all stretches of ``width`` values, by their start."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._rewind[: len(differences)]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

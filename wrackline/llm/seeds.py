"""Spaced-seed matching: find passages shared by two texts while tolerating word substitutions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from wrackline.llm.arrays import sizes_to_offsets, mix64
from wrackline.llm.spans import Spans


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    A *seed* is the hash of the words at a mask's ``1`` positions. For every placement of substitutions,
    at least one of the ``masks`` must fit in the window while avoiding them all. Comparing only around
    matching seeds therefore produces no false negatives.

    A query shorter than the window must match exactly and in full. A query too short for any mask
    is not evidence of leakage and never matches.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("11111", "101111", "110111", "1101000011")

    def __post_init__(self) -> None:
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_mask = sum(1 << position for position in positions)
            if all(mask & substitution_mask for mask in shifted_masks):
                raise ValueError(
                    f"no mask fits between the substitutions {substitution_mask:0{self.window}b}"
                )

    def seeds(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each mask's length and its seeds over a sequence of word hashes, indexed by start position."""
        for mask in self.masks:
            multipliers = mix64(np.arange(len(mask)) + (int(mask, 2) << 8)) | np.uint64(
                1
            )
            seeds = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
            for position, bit in enumerate(mask):
                if bit == "1":
                    seeds += (
                        words[position : position + len(seeds)] * multipliers[position]
                    )
            yield len(mask), seeds


class SeedIndex:
    """A sorted seed index over a sequence of word hashes, reusable across queries."""

    def __init__(self, words: np.ndarray, rule: OverlapRule):
        self._words, self._rule = words, rule
        self._seeds = [(seeds, np.argsort(seeds)) for _, seeds in rule.seeds(words)]

    def overlaps(self, query: np.ndarray) -> list[tuple[int, int]]:
        """Return the start and end of each maximal span of indexed words that overlaps with ``query``."""
        text, rule = self._words, self._rule
        window, max_mismatches = (
            (rule.window, rule.substitutions)
            if len(query) >= rule.window
            else (len(query), 0)
        )
        is_overlap_start = np.zeros(len(text), bool)
        for shift in self._shifts(query):
            start = max(shift, 0)
            end = min(shift + len(query), len(text))
            cumulative_mismatches = sizes_to_offsets(
                text[start:end] != query[start - shift : end - shift]
            )
            is_overlap_start[
                start
                + np.flatnonzero(
                    cumulative_mismatches[window:] - cumulative_mismatches[:-window]
                    <= max_mismatches
                )
            ] = True
        starts = np.flatnonzero(is_overlap_start)
        spans = Spans(np.zeros_like(starts), starts, starts + window).merged()
        return list(zip(spans.start, spans.end))

    def _shifts(self, query: np.ndarray) -> np.ndarray:
        """Return the candidate alignment offsets of ``query`` in the text, based on matching seeds."""
        is_hit = np.zeros(len(query) + len(self._words), bool)
        for (text_seeds, order), (_, query_seeds) in zip(
            self._seeds, self._rule.seeds(query)
        ):
            starts, ends = (
                np.searchsorted(text_seeds, query_seeds, side, order)
                for side in ("left", "right")
            )
            for offset in np.flatnonzero(ends > starts):
                is_hit[order[starts[offset] : ends[offset]] - offset + len(query)] = (
                    True
                )
        return np.flatnonzero(is_hit) - len(query)

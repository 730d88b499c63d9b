"""Word shingle sets, with similarity sketching and exact Jaccard matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wrackline.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
)
from wrackline.llm.texts import Words

_EMPTY = np.uint64(2**64 - 1)
# The high bits of a value hold its round number, so earlier rounds always take precedence in a bin.
_ROUND_BITS = np.uint64(16)
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle ``hashes`` of each text in a batch, with each set's offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text has one shingle, or none if it has no words."""
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        widths = np.clip(n_words, 1, width)
        counts = n_words - widths + 1
        hashes = mix64(
            RollingHash(words.hashes()).at(
                concat_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
            )
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = run_start_mask(hashes)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def sketches(self, n_bins: int) -> np.ndarray:
        """Compute ``n_bins`` values per set using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

        Each round hashes every shingle to one bin, which keeps its minimum value. A set is done once
        all its bins are filled, usually after a few rounds. After ``n_bins`` rounds, bins are assigned
        sequentially so that none stays empty. Two sets match in a bin with probability equal to their
        Jaccard similarity, and the match count has the same concentration bounds as independent hashes.
        """
        sketches = np.full((len(self.sizes), n_bins), _EMPTY)
        active_sets = np.flatnonzero(self.sizes)
        start_round = 0
        while len(active_sets):
            sizes = self.sizes[active_sets]
            shingles = self.hashes[concat_ranges(self.bounds[active_sets], sizes)]
            # Extra rounds do not change the result, so batch several rounds when few shingles remain.
            end_round = min(
                start_round + 1 + _HASH_BATCH_SIZE // len(shingles), 2 * n_bins
            )
            rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
            round_hashes = mix64(shingles ^ mix64(rounds))
            bins = (
                (round_hashes & np.uint64(0xFFFFFFFF)) * np.uint64(n_bins)
                >> np.uint64(32)
            ).view(np.int64)
            bins[max(n_bins - start_round, 0) :] = (
                np.arange(max(start_round, n_bins), end_round)[:, None] - n_bins
            )
            values = rounds << (64 - _ROUND_BITS) | round_hashes >> _ROUND_BITS
            np.minimum.at(
                sketches.ravel(),
                (np.repeat(active_sets * n_bins, sizes) + bins).ravel(),
                values.ravel(),
            )
            active_sets = active_sets[(sketches[active_sets] == _EMPTY).any(axis=1)]
            start_round = end_round
        return sketches

    def links(
        self, labels: np.ndarray, threshold_percent: int
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect all sets whose Jaccard similarity is at least ``threshold_percent``.

        Sets with equal ``labels`` are already in the same connected component. Connected sets are never
        compared, so a cluster of similar sets yields a spanning tree rather than all pairs.
        """
        intersections = _IntersectionCounter(self)
        sizes = self.sizes
        labels = labels.copy()
        n_shared = intersections.n_shared
        for set_id in np.flatnonzero(100 * n_shared >= threshold_percent * sizes):
            min_overlap = -(
                -threshold_percent
                * (sizes[:set_id] + sizes[set_id])
                // (100 + threshold_percent)
            )
            is_candidate = (
                np.minimum(n_shared[:set_id], n_shared[set_id]) >= min_overlap
            )
            candidate_ids = np.flatnonzero(
                is_candidate & (labels[:set_id] != labels[set_id])
            )
            if len(candidate_ids):
                matched_ids = candidate_ids[
                    intersections.sizes(set_id, candidate_ids)
                    >= min_overlap[candidate_ids]
                ]
                for label, first_index in zip(
                    *np.unique(labels[matched_ids], return_index=True)
                ):
                    labels[labels == label] = labels[set_id]
                    yield set_id, matched_ids[first_index]


class _IntersectionCounter:
    """Computes exact intersection sizes, using bitmaps for common shingles and posting lists for rare ones."""

    def __init__(self, sets: ShingleSets):
        n_sets = len(sets.sizes)
        order = np.argsort(sets.hashes)
        self._holders = np.repeat(np.arange(n_sets), sets.sizes)[order]
        run_starts = np.flatnonzero(run_start_mask(sets.hashes[order]))
        counts = np.diff(run_starts, append=len(order))
        self.n_shared = np.bincount(
            self._holders[np.repeat(counts > 1, counts)], minlength=n_sets
        )

        is_common = counts > max(n_sets // 64, 1)
        bit_indices = np.repeat(
            np.arange(is_common.sum(), dtype=np.uint64), counts[is_common]
        )
        self._bitmaps = np.zeros((n_sets, is_common.sum() // 64 + 1), np.uint64)
        flat_indices = self._holders[
            np.repeat(is_common, counts)
        ] * self._bitmaps.shape[1] + (bit_indices >> 6).view(np.int64)
        np.add.at(self._bitmaps.ravel(), flat_indices, 1 << (bit_indices & 63))

        # For each shingle of each set, the start and length of its posting list in ``_holders`` (empty if common).
        self._bounds = sets.bounds
        self._lists = np.empty((2, len(order)), np.int64)
        self._lists[:, order] = np.repeat(
            [run_starts, np.where(is_common, 0, counts)], counts, axis=1
        )

    def sizes(self, set_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the number of shingles that set ``set_id`` shares with each set in ``candidate_ids``."""
        postings = self._holders[
            concat_ranges(
                *self._lists[:, self._bounds[set_id] : self._bounds[set_id + 1]]
            )
        ]
        n_common = np.bitwise_count(
            self._bitmaps[candidate_ids] & self._bitmaps[set_id]
        ).sum(axis=1, dtype=np.int64)
        return (
            n_common
            + np.bincount(postings, minlength=len(self._bitmaps))[candidate_ids]
        )

"""Per-shard suffix arrays, organized into levels with the logarithmic method (Bentley and Saxe, 1980).

The arrays are sparse: each entry holds the suffix at a segment's anchor and the bytes preceding it.
Two windows are equal if and only if their entries match far enough on both sides of the anchor, which
is checked in bulk using the longest common prefix (LCP) of adjacent entries. Matching never relies on hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from wrackline.llm.anchors import ShardRouter, to_padded_matrix
from wrackline.llm.arrays import concat_ranges, run_start_mask
from wrackline.llm.spans import Spans
from wrackline.llm.texts import flatten_to_bytes


@dataclass
class SuffixLevel:
    """Index entries sorted by suffix. ``name`` is set if the level was persisted by a previous run."""

    entries: np.ndarray
    anchor_bytes: int
    name: int | None = None

    @cached_property
    def heads(self) -> np.ndarray:
        """The anchor bytes of each entry, used as lookup keys. Entries with different keys share no window."""
        return self.entries["suffix"].astype(f"S{self.anchor_bytes}")

    def scan(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted, distinct ``keys`` and return a mask of those found, plus the matching entries."""
        starts = np.searchsorted(self.heads, keys)
        found = self.heads.take(starts, mode="clip") == keys
        counts = np.searchsorted(self.heads, keys[found], "right") - starts[found]
        return found, self.entries.take(concat_ranges(starts[found], counts))

    def to_bytes(self) -> bytes:
        """Serialize the level in the format read by :meth:`LeveledSuffixIndex.load`."""
        return zstandard.compress(self.entries.tobytes())


class LeveledSuffixIndex:
    """A suffix index with strictly decreasing level size classes, so ``n`` entries need at most log2(n) + 1 levels."""

    def __init__(self, routing: ShardRouter):
        self.levels: list[SuffixLevel] = []
        self._routing = routing
        text_fields = [
            ("suffix", f"S{routing.match_bytes}"),
            ("backwards", f"S{routing.n_places}"),
        ]
        metadata_fields = [
            ("is_new", "?"),
            ("serial", "<i8"),
            ("anchor", "<i4"),
            ("n_before", "<i4"),
            ("n_after", "<i4"),
        ]
        self._layout = np.dtype(text_fields + metadata_fields)

    def load(self, name: int, serialized: bytes) -> None:
        """Load a level from a previous run, oldest first. Its text is treated as preceding all new text."""
        entries = np.frombuffer(
            bytearray(zstandard.decompress(serialized)), self._layout
        )
        entries["is_new"] = False
        self.levels.append(SuffixLevel(entries, self._routing.anchor_bytes, name))

    def add(self, segments: pa.RecordBatch) -> Spans:
        """Index a batch and return the duplicate spans found.

        Batches may arrive in any order: if a batch contains an earlier occurrence than the one
        already indexed, the indexed occurrence is reported as the duplicate.
        """
        batch = self._sorted(self._entries(segments))
        run_starts = np.flatnonzero(run_start_mask(batch.heads))
        counts = np.diff(run_starts, append=len(batch.entries))
        scans = [level.scan(batch.heads[run_starts]) for level in self.levels]
        has_match = np.any([counts > 1, *(found for found, _ in scans)], axis=0)
        candidate_indices = np.flatnonzero(np.repeat(has_match, counts))

        candidates = _concat_entries(
            batch.entries.take(candidate_indices), *(matches for _, matches in scans)
        )
        spans, is_redundant = _find_duplicates(candidates, self._routing)
        # Skip entries whose windows all occur earlier, so that duplicates do not grow the index.
        novel_indices = np.delete(
            np.arange(len(batch.entries)),
            candidate_indices[is_redundant[: len(candidate_indices)]],
        )
        if len(novel_indices):
            self._push(
                SuffixLevel(batch.entries.take(novel_indices), batch.anchor_bytes)
            )
        return spans

    def _push(self, level: SuffixLevel) -> None:
        while (
            self.levels
            and len(self.levels[-1].entries).bit_length()
            <= len(level.entries).bit_length()
        ):
            level = self._sorted(
                _concat_entries(self.levels.pop().entries, level.entries)
            )
        self.levels.append(level)

    def _sorted(self, entries: np.ndarray) -> SuffixLevel:
        # The stable sort detects presorted runs, so merging two levels takes linear time.
        return SuffixLevel(
            entries.take(np.argsort(entries["suffix"], kind="stable")),
            self._routing.anchor_bytes,
        )

    def _entries(self, segments: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_to_bytes(segments["text"])
        data = np.frombuffer(data, np.uint8)
        n_before = segments["n_before"].to_numpy()
        anchors = offsets[:-1] + n_before
        n_after = np.diff(offsets) - n_before
        entries = np.empty(len(segments), self._layout)
        slices_by_field = {
            "suffix": (data, anchors, n_after),
            "backwards": (data[::-1], len(data) - anchors, n_before),
        }
        for name, slices in slices_by_field.items():
            entries[name] = (
                to_padded_matrix(*slices, self._layout[name].itemsize)[0]
                .view(self._layout[name])
                .ravel()
            )
        entries["is_new"], entries["n_before"], entries["n_after"] = (
            True,
            n_before,
            n_after,
        )
        entries["serial"], entries["anchor"] = (
            segments["serial"],
            segments["start"].to_numpy() + n_before,
        )
        return entries


def _concat_entries(*parts: np.ndarray) -> np.ndarray:
    """Concatenate entries as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


class _PrefixClasses:
    """Groups strings by a prefix of any length, using a single string sort and an LCP array."""

    def __init__(self, strings: np.ndarray):
        order = np.argsort(strings, kind="stable")
        byte_matrix = (
            strings.take(order).view(np.uint8).reshape(len(order), strings.itemsize)
        )
        mismatches = np.ones((len(order) + 1, strings.itemsize + 1), bool)
        mismatches[1:-1, :-1] = byte_matrix[1:] != byte_matrix[:-1]
        self._common = mismatches.argmax(axis=1).astype(np.int32)
        self._rank = np.argsort(order)
        self.longest_shared = np.maximum(self._common[:-1], self._common[1:])[
            self._rank
        ]

    def numbers(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Return class ids for the strings at ``indices``, equal if and only if their first ``length`` bytes match."""
        return np.cumsum(self._common < length)[self._rank[indices]]


def _find_duplicates(
    entries: np.ndarray, routing: ShardRouter
) -> tuple[Spans, np.ndarray]:
    """Return the duplicate spans of new entries, and a mask of entries whose windows are all duplicates."""
    occurrence_order = np.lexsort(
        [entries["anchor"], entries["serial"], entries["is_new"]]
    )
    entries = entries.take(occurrence_order)
    right = _PrefixClasses(entries["suffix"])
    left = _PrefixClasses(entries["backwards"])
    min_before = routing.match_bytes - np.minimum(
        entries["n_after"], right.longest_shared
    )
    max_before = np.minimum(entries["n_before"], left.longest_shared)

    n_duplicates, left_extent, right_extent = np.zeros((3, len(entries)), np.int64)
    for n_before in range(routing.n_places):
        n_after = routing.match_bytes - n_before
        candidates = np.flatnonzero((min_before <= n_before) & (n_before <= max_before))
        window_ids = right.numbers(n_after, candidates) << 32 | left.numbers(
            n_before, candidates
        )
        order = np.argsort(window_ids, kind="stable")
        duplicates = candidates[order[~run_start_mask(window_ids[order])]]
        n_duplicates[duplicates] += 1
        left_extent[duplicates], right_extent[duplicates] = n_before, np.maximum(
            right_extent[duplicates], n_after
        )

    # Every window of an entry contains its anchor, so the duplicate windows form one contiguous span.
    is_new_duplicate = (n_duplicates > 0) & entries["is_new"]
    anchors = entries["anchor"][is_new_duplicate]
    is_redundant = (
        n_duplicates
        == entries["n_before"] + entries["n_after"] - routing.match_bytes + 1
    )
    spans = Spans(
        entries["serial"][is_new_duplicate],
        anchors - left_extent[is_new_duplicate],
        anchors + right_extent[is_new_duplicate],
    )
    return spans, is_redundant[np.argsort(occurrence_order)]

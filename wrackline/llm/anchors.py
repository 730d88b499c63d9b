"""Select the suffixes for a sparse suffix array and assign them to shards.

A *window* is a ``match_bytes``-byte substring of a document. Its *anchor* is the start of its minimizer,
the short substring with the smallest hash, so identical windows have the same anchor offset. Adjacent
windows usually share an anchor and together form a *segment*. Partitioning segments by the bytes at
their anchor sends all identical windows to the same shard, at about one record per 40 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wrackline.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    find_parent_indices,
    run_start_mask,
)
from wrackline.llm.texts import to_binary_array, flatten_to_bytes, split_batches

# Longer anchors match by chance less often, but produce more segments and therefore more overlap.
ANCHOR_BYTES = 24
# A segment covers ``length`` bytes from ``start``, of which ``n_before`` precede the anchor.
_INT_COLUMNS = ("serial", "start", "length", "n_before")
SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(_INT_COLUMNS, pa.int64()) | {"text": pa.large_binary()}
)

_WINDOW_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class ShardRouter:
    """Assigns windows to shards. Identical windows are always co-located, regardless of the configuration.

    A phrase that occurs in many different contexts would skew its anchor's shard. Windows with these
    hot anchors, listed in ``crowded``, are routed individually by the hash of the whole window.
    """

    match_bytes: int
    n_shards: int
    crowded: tuple[int, ...] = ()

    @property
    def anchor_bytes(self) -> int:
        """Length of the candidate anchor substrings."""
        return min(ANCHOR_BYTES, (self.match_bytes + 1) // 2)

    @property
    def n_places(self) -> int:
        """Number of possible anchor positions in a window."""
        return self.match_bytes - self.anchor_bytes + 1

    def stretches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split rows with a ``serial`` and a ``text`` into segments (:data:`SEGMENT_SCHEMA` plus a ``route`` key)."""
        hot_anchors = np.sort(np.array(self.crowded, np.int64))
        for documents in split_batches(batches):
            data, doc_offsets = flatten_to_bytes(documents["text"])
            for chunk_start in range(
                0, len(data) - self.match_bytes + 1, _WINDOW_BATCH_SIZE
            ):
                chunk = np.frombuffer(data, np.uint8)[
                    chunk_start : chunk_start
                    + _WINDOW_BATCH_SIZE
                    + self.match_bytes
                    - 1
                ]
                yield self._cut(
                    chunk,
                    doc_offsets - chunk_start,
                    documents["serial"].to_numpy(),
                    hot_anchors,
                )

    def _cut(
        self,
        data: np.ndarray,
        doc_offsets: np.ndarray,
        serials: np.ndarray,
        hot_anchors: np.ndarray,
    ) -> pa.RecordBatch:
        hashes = RollingHash(data)
        anchors = _leftmost_minima(hashes.everywhere(self.anchor_bytes), self.n_places)
        is_start = run_start_mask(anchors)
        # Split windows that cross a document boundary into separate segments, which are dropped below.
        split_points = np.concatenate([doc_offsets, doc_offsets - self.match_bytes + 1])
        is_start[split_points[(split_points >= 0) & (split_points < len(is_start))]] = (
            True
        )

        def has_hot_anchor(windows: np.ndarray) -> np.ndarray:
            routes = hashes.at(anchors[windows], self.anchor_bytes).view(np.int64)
            return np.searchsorted(hot_anchors, routes, "right") > np.searchsorted(
                hot_anchors, routes
            )

        starts = np.flatnonzero(is_start)
        starts = np.flatnonzero(
            is_start
            | np.repeat(has_hot_anchor(starts), np.diff(starts, append=len(is_start)))
        )
        lengths = np.diff(starts, append=len(is_start)) + self.match_bytes - 1
        doc_indices = find_parent_indices(doc_offsets, starts)
        is_within_doc = starts + lengths <= doc_offsets[doc_indices + 1]
        starts = starts[is_within_doc]
        lengths = lengths[is_within_doc]
        doc_indices = doc_indices[is_within_doc]

        window_hashes = hashes.at(starts, self.match_bytes)
        anchor_hashes = hashes.at(anchors[starts], self.anchor_bytes)
        routes = np.where(has_hot_anchor(starts), window_hashes, anchor_hashes).view(
            np.int64
        )
        padded, data_mask = to_padded_matrix(
            data, starts, lengths, self.match_bytes + self.n_places
        )
        texts = to_binary_array(padded[data_mask], sizes_to_offsets(lengths))
        columns = [
            serials[doc_indices],
            starts - doc_offsets[doc_indices],
            lengths,
            anchors[starts] - starts,
            texts,
        ]
        return pa.record_batch(columns, schema=SEGMENT_SCHEMA).append_column(
            "route", pa.array(routes)
        )


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return slices of ``data`` as zero-padded matrix rows, along with a mask of the non-padding cells."""
    data_mask = np.tri(width + 1, width, -1, dtype=bool).take(lengths, axis=0)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= data_mask
    return rows, data_mask


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)

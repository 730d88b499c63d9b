"""Text spans marked for removal, collected from all shards and grouped by document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.llm.arrays import sizes_to_offsets, run_start_mask
from wrackline.llm.corpus import left_join_on_serial
from wrackline.llm.shards import map_shards, pack_blocks, unpack_blocks
from wrackline.llm.texts import to_binary_array, flatten_to_bytes

SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"

_RECORD_SCHEMA = pa.schema(dict.fromkeys(["serial", "start", "length"], pa.int64()))


class Spans(NamedTuple):
    """Half-open intervals ``[start, end)``, each in the document identified by ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def from_lists(cls, span_lists: pa.Array) -> Spans:
        """Build spans from a :data:`SPAN_LIST_TYPE` column, using the row index as ``owner``."""
        start, end = (field.to_numpy() for field in span_lists.flatten().flatten())
        return cls(
            np.repeat(
                np.arange(len(span_lists)), pc.list_value_length(span_lists).to_numpy()
            ),
            start,
            end,
        )

    def merged(self) -> Spans:
        """Merge overlapping and adjacent spans, and return them sorted by document and start."""
        if not len(self.owner):
            return self
        documents, doc_indices = np.unique(self.owner, return_inverse=True)
        # Positions are below 2**31, so putting the document index in the high bits prevents merging across documents.
        start = np.sort((doc_indices << 32) + self.start)
        end = np.sort((doc_indices << 32) + self.end)
        gaps = np.flatnonzero(start[1:] > end[:-1])
        start = start[np.append(0, gaps + 1)]
        end = end[np.append(gaps, -1)]
        return Spans(documents[start >> 32], start & 0xFFFFFFFF, end & 0xFFFFFFFF)

    def packed(self, n_shards: int) -> pa.RecordBatch:
        """Merge the spans and pack them into blocks for :func:`with_spans`. ``owner`` must hold document serials."""
        serial, start, end = self.merged()
        return pack_blocks(
            pa.record_batch([serial, start, end - start], schema=_RECORD_SCHEMA),
            serial,
            n_shards,
        )


def with_spans(texts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the merged, sorted spans in ``blocks`` for each ``serial``."""
    document_spans = map_shards(
        blocks, _group_spans_by_document, f"serial bigint, spans {SPAN_LIST_TYPE}"
    )
    return left_join_on_serial(texts, document_spans).withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPAN_LIST_TYPE))
    )


def total_length(spans_column: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts as binary, removing sorted, disjoint ranges of their :func:`flatten_to_bytes` buffer."""
    text_bytes, offsets = flatten_to_bytes(texts)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(text_bytes)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return to_binary_array(
        np.frombuffer(text_bytes, np.uint8)[keep_mask], offsets - removed_before
    ).cast(pa.binary())


def _group_spans_by_document(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = pa.concat_batches(list(unpack_blocks(blocks, _RECORD_SCHEMA)))
    serial, start, length = (column.to_numpy() for column in records.columns)
    serial, start, end = Spans(serial, start, start + length).merged()
    doc_offsets = np.flatnonzero(run_start_mask(serial))
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    span_lists = pa.ListArray.from_arrays(np.append(doc_offsets, len(serial)), spans)
    yield pa.record_batch({"serial": serial[doc_offsets], "spans": span_lists})

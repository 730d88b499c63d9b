"""Substring deduplication: remove word sequences that occur earlier in the corpus.

Every window of consecutive words gets two Rabin-Karp hashes: one selects the shard, and the other is
the deduplication key within it. Every occurrence of a key after the first is a duplicate, and each
document's duplicates are merged into maximal spans.

Tasks deduplicate map-side first, so even a passage that makes up a third of the corpus sends only one
record per buffer to its shard. Distinct windows collide only if both shard and key match. The probability
is about 1e-13 per window and does not grow with the corpus, because shard size stays constant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.llm.arrays import (
    SECOND_MULTIPLIER,
    RollingHash,
    mix64,
    concat_ranges,
    run_start_mask,
)
from wrackline.llm.corpus import Corpus
from wrackline.llm.shards import (
    BLOCK_SCHEMA,
    estimate_shard_count,
    coalesce_batches,
    map_shards,
    map_texts,
    pack_blocks,
    unpack_blocks,
)
from wrackline.llm.spans import Spans, remove_byte_ranges, total_length, with_spans
from wrackline.llm.texts import Words, split_batches, text_udf

# A record is a window to check or, if ``n_settled`` is nonzero, a known duplicate span of that many words.
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(["key", "serial", "start", "n_settled"], pa.int64())
)


def remove_repeated_windows(
    documents: DataFrame, window: int = 20, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or at a lower offset in the
    same document. Words are compared without normalization, and windows are computed on the original
    input, before any removal.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its whitespace, ``n_words``
    of the input, ``n_removed``, and the removed ``spans`` as word positions. Null text is treated as
    empty, and text shorter than a window is unchanged. Null and duplicate ids are ordered as in
    :class:`Corpus`, so a duplicate row counts as a later occurrence. Other columns are ignored, and
    empty input produces empty output. Each task holds the windows for ``shard_bytes`` of text in
    memory, or for a single document if that is larger.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = Corpus(documents).texts
    n_shards = estimate_shard_count(texts, shard_bytes)
    partition_fn = partial(_partition_windows, window=window, n_shards=n_shards)
    find_duplicates = partial(_find_shard_duplicates, window=window, n_shards=n_shards)
    span_blocks = map_shards(
        map_texts(texts, partition_fn), find_duplicates, BLOCK_SCHEMA
    )

    remove_words_udf = text_udf(_remove_words, "struct<kept: binary, n_words: bigint>")
    deduplicated = with_spans(texts, span_blocks).withColumn(
        "cut", remove_words_udf("text", "spans")
    )
    text = F.col("cut.kept").cast("string").alias("text")
    n_removed = total_length("spans").alias("n_removed")
    return deduplicated.select("doc_id", text, "cut.n_words", n_removed, "spans")


def _hash_windows(documents: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(documents["text"])
    hashes = words.hashes()
    doc_offsets = words.bounds[:-1]
    window_counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    starts = concat_ranges(doc_offsets, window_counts)
    return pa.record_batch(
        {
            "key": RollingHash(hashes).everywhere(window)[starts].view(np.int64),
            "serial": np.repeat(documents["serial"].to_numpy(), window_counts),
            "start": starts - np.repeat(doc_offsets, window_counts),
            "route": RollingHash(mix64(hashes), SECOND_MULTIPLIER)
            .everywhere(window)[starts]
            .view(np.int64),
        }
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Route each window's first occurrence in a buffer to its shard. Known duplicates are sent as merged spans."""
    for windows in coalesce_batches(
        _hash_windows(batch, window) for batch in split_batches(batches)
    ):
        key, serial, start, route = (column.to_numpy() for column in windows.columns)
        is_duplicate = _is_duplicate(key, serial, start)
        duplicate_spans = Spans(
            serial[is_duplicate], start[is_duplicate], start[is_duplicate] + window
        ).merged()
        first_indices = np.flatnonzero(~is_duplicate)
        columns = [
            np.append(key[first_indices], np.zeros_like(duplicate_spans.owner)),
            np.append(serial[first_indices], duplicate_spans.owner),
            np.append(start[first_indices], duplicate_spans.start),
            np.append(
                np.zeros_like(first_indices),
                duplicate_spans.end - duplicate_spans.start,
            ),
        ]
        yield pack_blocks(
            pa.record_batch(columns, schema=_RECORD_SCHEMA),
            np.append(route[first_indices], duplicate_spans.owner),
            n_shards,
        )


def _find_shard_duplicates(
    blocks: Iterator[pa.RecordBatch], window: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, retaining only the earliest occurrence of each key between batches."""
    earliest = pa.RecordBatch.from_pylist([], _RECORD_SCHEMA)
    for batch in coalesce_batches(unpack_blocks(blocks, _RECORD_SCHEMA)):
        records = pa.concat_batches([earliest, batch])
        key, serial, start, known_lengths = (
            column.to_numpy() for column in records.columns
        )
        is_candidate = known_lengths == 0
        is_duplicate = ~is_candidate
        is_duplicate[is_candidate] = _is_duplicate(
            key[is_candidate], serial[is_candidate], start[is_candidate]
        )
        lengths = np.where(
            is_candidate[is_duplicate], window, known_lengths[is_duplicate]
        )
        yield Spans(
            serial[is_duplicate], start[is_duplicate], start[is_duplicate] + lengths
        ).packed(n_shards)
        earliest = records.filter(~is_duplicate)


def _is_duplicate(key: np.ndarray, serial: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Return a boolean mask of all but the earliest occurrence of each key."""
    key_order = np.argsort(key)
    counts = np.diff(np.flatnonzero(run_start_mask(key[key_order])), append=len(key))
    repeated_indices = key_order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    position = (
        np.unique(serial[repeated_indices], return_inverse=True)[1] << 32
    ) + start[repeated_indices]
    earliest = np.minimum.reduceat(position, np.cumsum(counts) - counts)
    mask = np.zeros(len(key), bool)
    mask[repeated_indices] = position > np.repeat(earliest, counts)
    return mask


def _remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words, (row, start, end) = Words.of(texts), Spans.from_lists(spans)
    cleaned_texts = remove_byte_ranges(
        texts,
        words.starts[words.bounds[row] + start],
        words.ends[words.bounds[row] + end - 1],
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, pa.array(np.diff(words.bounds))], ["kept", "n_words"]
    )

"""Suffix-array deduplication: remove long byte substrings that occur earlier in the corpus.

Suffixes are partitioned so that identical substrings land in the same shard (:mod:`anchors`). Each
shard is processed in batches: a suffix array is built for the batch and scanned against the shard's
index levels for long matches. The batch then becomes a new level, and levels of similar size are
merged (:mod:`suffix_levels`). Levels can be persisted, so incremental loads can be deduplicated
against all previous loads without rereading their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.llm.anchors import SEGMENT_SCHEMA, ShardRouter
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
from wrackline.llm.suffix_levels import LeveledSuffixIndex
from wrackline.llm.texts import to_binary_array, flatten_to_bytes, text_udf
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.sources.store import changing

SHARD_BYTES = 4 << 20
# Target size of each batch of segments indexed within a shard.
BATCH_BYTES = 4 << 20
# The sampling rate is chosen so that an anchor frequent enough to fill a shard appears this many times.
_HOT_ANCHOR_SAMPLE_HITS = 64
_MAX_HOT_ANCHORS = 1 << 20

# A level id combines the store version that wrote it with its position in the index, which is below this limit.
_PLACES = 64
_INDEX_SCHEMA = f"{BLOCK_SCHEMA}, level bigint, entries binary"


def remove_repeated_bytes(
    documents: DataFrame, match_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``match_bytes`` bytes that has an earlier occurrence.

    An occurrence is earlier if it starts in a document with a smaller id, or at a lower offset in the
    same document. Matches may overlap but never cross documents, and are computed on the original
    input, before any removal.

    Returns one row per document: ``doc_id``, ``kept_bytes``, their decoded ``text`` (a partially
    removed character becomes U+FFFD), ``n_bytes`` of the input, ``n_removed`` and the removed
    ``spans``. Null text is treated as empty, and text shorter than ``match_bytes`` is unchanged. Null
    and duplicate ids are ordered as in :class:`Corpus`, so a duplicate row counts as a later
    occurrence. Other columns are ignored, and empty input produces empty output. Each task indexes
    about ``shard_bytes`` of text at a time.
    """
    texts = Corpus(documents).texts
    routing = plan_routing(texts, match_bytes, shard_bytes)
    find_duplicates = partial(
        _find_shard_duplicates, routing=routing, batch_bytes=BATCH_BYTES
    )
    return _remove_duplicate_spans(
        texts,
        map_shards(
            _build_segment_blocks(texts, routing), find_duplicates, BLOCK_SCHEMA
        ),
    )


def extend_index(
    documents: DataFrame, index_path: str, routing: ShardRouter | None = None
) -> DataFrame:
    """Apply :func:`remove_repeated_bytes` to an incremental load and add it to the index at ``index_path``.

    Everything already indexed counts as earlier, regardless of id. Only new and merged levels are
    written, and they are committed atomically. The first load fixes the ``routing``, so configure
    enough shards for the expected corpus size.
    """
    texts = Corpus(documents).texts
    with changing(documents.sparkSession, index_path) as store:
        if "routing" not in store.notes:
            store.notes["routing"] = astuple(routing or plan_routing(texts))
        routing = ShardRouter(*store.notes["routing"])
        retired = store.read("retired", if_absent="shard int, level bigint")
        active_levels = lookup_join(
            store.read("levels", if_absent=_INDEX_SCHEMA),
            retired,
            retired.columns,
            "left_anti",
            stored=True,
        )

        update_index = partial(
            _update_shard_index,
            routing=routing,
            batch_bytes=BATCH_BYTES,
            version=store.version + 1,
        )
        segment_blocks = _build_segment_blocks(texts, routing)
        changes = map_shards(
            union_all([segment_blocks, active_levels]),
            update_index,
            _INDEX_SCHEMA,
            "level",
        )
        target_table = F.expr(
            "CASE WHEN level IS NULL THEN 'repeats' WHEN entries IS NULL THEN 'retired' ELSE 'levels' END"
        )
        columns_by_table = {
            "repeats": segment_blocks.columns,
            "retired": retired.columns,
            "levels": changes.columns,
        }
        store.drop("repeats")
        store.append_split(changes, target_table, columns_by_table)
    return _remove_duplicate_spans(texts, store.read("repeats"))


def plan_routing(
    texts: DataFrame, match_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> ShardRouter:
    """Choose the shard count for :attr:`Corpus.texts` and detect hot anchors that would each fill a shard.

    Hot anchors are detected from a sample, which is safe because routing does not affect the result.
    """
    if match_bytes < 1:
        raise ValueError("a match needs at least one byte")
    routing = ShardRouter(match_bytes, estimate_shard_count(texts, shard_bytes))
    segments_per_shard = 2 * shard_bytes // (routing.n_places + 1)
    sample = texts.filter(
        F.pmod(
            F.xxhash64("serial"),
            F.lit(max(1, segments_per_shard // _HOT_ANCHOR_SAMPLE_HITS)),
        )
        == 0
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            segments.select(["route", "text"])
            for segments in routing.stretches(batches)
        )

    sampled_segments = sample.select("serial", "text").mapInArrow(
        extract_segments, "route bigint, text binary"
    )
    route_counts = sampled_segments.groupBy("route").agg(
        F.count_distinct(F.xxhash64("text")).alias("load")
    )
    hot_anchors = (
        route_counts.filter(F.col("load") >= _HOT_ANCHOR_SAMPLE_HITS)
        .orderBy(F.desc("load"), "route")
        .limit(_MAX_HOT_ANCHORS)
    )
    return replace(routing, crowded=tuple(row.route for row in hot_anchors.collect()))


def _build_segment_blocks(texts: DataFrame, routing: ShardRouter) -> DataFrame:
    return map_texts(texts, partial(_partition_segments, routing=routing))


def _partition_segments(
    batches: Iterator[pa.RecordBatch], routing: ShardRouter
) -> Iterator[pa.RecordBatch]:
    """Route each segment's first occurrence in a buffer to its shard. Known duplicates are sent without their text."""
    for segments in coalesce_batches(routing.stretches(batches)):
        serial, start, length, route = (
            segments[name].to_numpy() for name in ("serial", "start", "length", "route")
        )
        corpus_order = np.lexsort([start, serial])
        text_codes = segments["text"].dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(segments), bool)
        is_duplicate[
            corpus_order[np.unique(text_codes[corpus_order], return_index=True)[1]]
        ] = False

        span_serial, span_start, span_end = Spans(
            serial[is_duplicate], start[is_duplicate], (start + length)[is_duplicate]
        ).merged()
        empty_texts = to_binary_array(b"", np.zeros(len(span_serial) + 1, np.int64))
        duplicates = pa.record_batch(
            [
                span_serial,
                span_start,
                span_end - span_start,
                np.zeros_like(span_serial),
                empty_texts,
            ],
            schema=SEGMENT_SCHEMA,
        )
        segments = pa.concat_batches(
            [segments.select(SEGMENT_SCHEMA.names).filter(~is_duplicate), duplicates]
        )
        yield pack_blocks(
            segments, np.append(route[~is_duplicate], span_serial), routing.n_shards
        )


def _index_blocks(
    index: LeveledSuffixIndex, blocks: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[Spans]:
    for batch in coalesce_batches(unpack_blocks(blocks, SEGMENT_SCHEMA), batch_bytes):
        is_known_duplicate = np.diff(flatten_to_bytes(batch["text"])[1]) == 0
        serial, start, length = (
            batch[name].to_numpy()[is_known_duplicate]
            for name in ("serial", "start", "length")
        )
        matched_spans = index.add(batch.filter(~is_known_duplicate))
        yield Spans(*map(np.append, matched_spans, (serial, start, start + length)))


def _find_shard_duplicates(
    blocks: Iterator[pa.RecordBatch], routing: ShardRouter, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        spans.packed(routing.n_shards)
        for spans in _index_blocks(LeveledSuffixIndex(routing), blocks, batch_bytes)
    )


def _update_shard_index(
    rows: Iterator[pa.RecordBatch], routing: ShardRouter, batch_bytes: int, version: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, its new levels, and tombstones (null ``entries``) for levels replaced by a merge.

    ``rows`` must contain the shard's stored levels first, followed by the blocks of new segments.
    """
    first_batch = next(rows)
    index = LeveledSuffixIndex(routing)
    stored_level_ids = set()
    shard = first_batch["shard"][0].as_py()

    def load_levels_and_yield_blocks() -> Iterator[pa.RecordBatch]:
        for batch in chain([first_batch], rows):
            for row in batch.select(["level", "entries"]).drop_null().to_pylist():
                index.load(row["level"], row["entries"])
                stored_level_ids.add(row["level"])
            yield batch.filter(batch["level"].is_null())

    for spans in _index_blocks(index, load_levels_and_yield_blocks(), batch_bytes):
        span_blocks = spans.packed(routing.n_shards)
        null_columns = [
            pa.nulls(len(span_blocks), first_batch[name].type)
            for name in ("level", "entries")
        ]
        yield pa.record_batch(
            span_blocks.columns + null_columns, schema=first_batch.schema
        )
    changes = [
        {"shard": shard, "level": level_id}
        for level_id in stored_level_ids - {level.name for level in index.levels}
    ]
    for position, level in enumerate(index.levels):
        if level.name is None:
            changes.append(
                {
                    "shard": shard,
                    "level": version * _PLACES + position,
                    "entries": level.to_bytes(),
                }
            )
    yield pa.RecordBatch.from_pylist(changes, first_batch.schema)


def _remove_duplicate_spans(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    deduplicated = with_spans(texts, repeats).withColumn(
        "kept_bytes", text_udf(_remove_bytes, "binary")("text", "spans")
    )
    return deduplicated.select(
        "doc_id",
        "kept_bytes",
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"),
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        total_length("spans").alias("n_removed"),
        "spans",
    )


def _remove_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    offsets, (row, start, end) = flatten_to_bytes(texts)[1], Spans.from_lists(spans)
    return remove_byte_ranges(texts, offsets[row] + start, offsets[row] + end)
